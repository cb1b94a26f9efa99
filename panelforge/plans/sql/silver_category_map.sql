WITH category_map AS (
  SELECT w.month_id, w.pattern_id, p.top_category, p.bottom_category, p.top_subcategory, p.bottom_subcategory, p.magazine, p.streaming_video, p.blog, p.streaming_audio, p.cable_broadcast_tv, p.radio, p.newspaper,
         w.property, w.media_title, w.channel, w.sub_channel, w."null"
  FROM (SELECT month_id, pattern_id,
          min(web_name) FILTER (WHERE level_name = 'Property') AS property,
          min(web_name) FILTER (WHERE level_name = 'Media Title') AS media_title,
          min(web_name) FILTER (WHERE level_name = 'Channel') AS channel,
          min(web_name) FILTER (WHERE level_name = 'Sub Channel') AS sub_channel,
          min(web_name) FILTER (WHERE level_name IS NULL) AS "null"
        FROM site_hierarchy GROUP BY month_id, pattern_id) w
  LEFT JOIN (SELECT pattern_id,
          first(category ORDER BY level_id ASC NULLS FIRST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, category ASC NULLS LAST) AS top_category,
          first(category ORDER BY level_id DESC NULLS LAST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, category ASC NULLS LAST) AS bottom_category,
          first(subcategory ORDER BY level_id ASC NULLS FIRST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, subcategory ASC NULLS LAST) AS top_subcategory,
          first(subcategory ORDER BY level_id DESC NULLS LAST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, subcategory ASC NULLS LAST) AS bottom_subcategory,
          first(Magazine ORDER BY level_id DESC NULLS LAST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, Magazine ASC NULLS LAST) AS magazine,
          first(Streaming_Video ORDER BY level_id DESC NULLS LAST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, Streaming_Video ASC NULLS LAST) AS streaming_video,
          first(Blog ORDER BY level_id DESC NULLS LAST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, Blog ASC NULLS LAST) AS blog,
          first(Streaming_Audio ORDER BY level_id DESC NULLS LAST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, Streaming_Audio ASC NULLS LAST) AS streaming_audio,
          first(Cable_Broadcast_TV ORDER BY level_id DESC NULLS LAST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, Cable_Broadcast_TV ASC NULLS LAST) AS cable_broadcast_tv,
          first(Radio ORDER BY level_id DESC NULLS LAST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, Radio ASC NULLS LAST) AS radio,
          first(Newspaper ORDER BY level_id DESC NULLS LAST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, Newspaper ASC NULLS LAST) AS newspaper
        FROM site_hierarchy GROUP BY pattern_id) p
  ON w.pattern_id IS NOT DISTINCT FROM p.pattern_id)
SELECT * FROM category_map
