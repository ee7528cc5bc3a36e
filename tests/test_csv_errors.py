"""Malformed and unlabelled CSV input."""

import pytest

from retainwise.sources.csv_files import read_table_csv


@pytest.mark.parametrize("row", ["1,2025-02-30,0,1", "abc,2025-02-03,0,1"])
def test_unreadable_values_fail(spark, tmp_path, row):
    (tmp_path / "churn_labels.csv").write_text("member_id,signup_date,churn,outreach\n" + row + "\n")
    with pytest.raises(Exception, match="cannot read"):
        read_table_csv(spark, str(tmp_path), "churn_labels").collect()


def test_labels_may_be_missing(spark, tmp_path):
    (tmp_path / "churn_labels.csv").write_text("member_id,signup_date,outreach\n1,2025-02-03,0\n")
    row = read_table_csv(spark, str(tmp_path), "churn_labels").first()
    assert row.member_id == 1 and row.churn is None
