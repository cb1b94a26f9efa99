"""A batch's good and malformed records are counted together."""

import gzip

from panelforge.sources.feeds import FEEDS
from panelforge.sources.scan import text_source
from panelforge.streaming.ingest import count_records


def test_counts_by_file(spark, tmp_path):
    spec = FEEDS["desktop_traffic"]
    good = "\t" * (len(spec.struct.fields) - 1)
    for name, lines in {"both": [good, "malformed for this test", good], "good": [good], "bad": ["malformed for this test"]}.items():
        with gzip.open(tmp_path / f"{name}.csv.gz", "wt") as file:
            file.writelines(line + "\n" for line in lines)
    counts = count_records(text_source(spark.read, spec, str(tmp_path)), spec)
    name = lambda path: path.rsplit("/", 1)[1].removesuffix(".csv.gz")
    assert [{name(f): n for f, n in x.items()} for x in counts] == [{"both": 2, "good": 1}, {"both": 1, "bad": 1}]
