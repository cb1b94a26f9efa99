import pytest

from panelforge.plans.models import gender_labels


def test_other_gender_values_do_not_hide_a_label(spark):
    rows = [(1, "289", "Male"), (1, "289", None), (2, "289", "Female"), (2, "289", "Male"), (3, "289", "Female"), (3, "289", "n/a")]
    got = gender_labels(spark.createDataFrame(rows, "person_id long, month_id string, gender string")).collect()
    assert sorted((r.person_id, r.label) for r in got) == [(1, 0.0), (3, 1.0)]
