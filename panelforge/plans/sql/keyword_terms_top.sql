WITH months AS (SELECT time_id, min(month_num) AS month_num FROM day_calendar WHERE time_id IS NOT NULL GROUP BY time_id),
t AS (SELECT m.month_num, unnest(list_distinct(list_filter(regexp_split_to_array(lower(v.keywords), '\s+'),
                                                          lambda x: x <> ''))) AS term
      FROM desktop_visits v JOIN months m ON v.time_id = m.time_id WHERE v.keywords IS NOT NULL),
c AS (SELECT month_num, term, count(*) AS visits FROM t GROUP BY 1, 2),
r AS (SELECT month_num, term, visits,
             row_number() OVER (PARTITION BY month_num ORDER BY visits DESC, term ASC) AS rank FROM c)
SELECT month_num, CAST(rank AS INTEGER) AS rank, term, visits FROM r WHERE rank <= 50
