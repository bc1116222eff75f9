"""Test that dormant customers are fully erased, even after an interrupted run."""

from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest

from lapsewatch.operators import lookups
from lapsewatch.plans.warehouse.erasure import STORES, CustomerStores
from lapsewatch.sources.tables import read_table
from tests.builders import make_line, score, write_data_folder
from tests.comparison import collect_sorted_rows
from tests.faults import INJECTED_FAILURE_MESSAGE, inject_failure

CUTOFF = datetime(2024, 1, 1)


@pytest.fixture
def tables(spark, tmp_path):
    """Build tables where customer 1 purchased at the cutoff, 2 has only a return after it, and 3 and 4 are dormant."""
    data_dir = write_data_folder(
        tmp_path / "shop",
        invoice_lines=[
            make_line(1, CUTOFF),
            make_line(2, "2023-01-01"),
            make_line(3, "2023-12-31 23:59"),
            make_line(3, None),
            make_line(None),
        ],
        invoice_feed=[
            make_line(2, "2024-02-01", quantity=-1, line_id=1, posted_at=CUTOFF)
        ],
        stored_scores=[score(1), score(3), score(4)],
        audit_scores=[score(None), score(4), score(4)],
    )
    return {name: read_table(spark, data_dir, name) for name in STORES}


def read_all_customer_ids(output) -> set:
    files = Path(output.location).rglob("*.parquet")
    return {
        customer_id
        for file in files
        for customer_id in pd.read_parquet(file).customer_id.dropna()
    }


def test_erasure_preserves_sales_and_is_idempotent(tables, output):
    stores = CustomerStores(output)
    stores.start_from(tables)
    report = collect_sorted_rows(stores.erase_dormant(CUTOFF))
    assert report == [
        ("audit_scores", 2, 1, 1, 0, 100, 0),
        ("invoice_feed", 0, 0, 1, 1, -10, -10),
        ("invoice_lines", 2, 1, 5, 2, 50, 20),
        ("stored_scores", 2, 2, 1, 1, 100, 100),
    ]
    assert read_all_customer_ids(output) == {1, 2}
    assert tables["stored_scores"].count() == 3
    stores.start_from(tables)
    assert collect_sorted_rows(stores.erase_dormant(CUTOFF)) == [
        (name, 0, 0, *table_stats) for name, _, _, *table_stats in report
    ]


def test_restores_table_from_backup_after_failed_overwrite(tables, output):
    stores = CustomerStores(output)
    stores.start_from(tables)
    stores.erase_dormant(CUTOFF)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        output.replace(
            "invoice_lines", inject_failure(tables["invoice_lines"], "customer_id", 1)
        )
    stores.start_from(tables)
    assert collect_sorted_rows(
        stores.erase_dormant(datetime(2024, 1, 2)), "erased_rows", "row_count"
    )[-1] == (1, 5)
    assert read_all_customer_ids(output) == {2}


def test_shuffle_join_includes_only_old_or_undated_lines_with_customer_id(
    tables, output, monkeypatch, set_setting
):
    monkeypatch.setattr(lookups, "BROADCAST_LIMIT_BYTES", 0)
    set_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    original_join = lookups.SkewAwareLookup.join
    joined_lines = []

    def spy_on_join(lookup, df, how):
        if "description" in df.columns:
            joined_lines.append(collect_sorted_rows(df, "customer_id"))
        return original_join(lookup, df, how)

    monkeypatch.setattr(lookups.SkewAwareLookup, "join", spy_on_join)
    stores = CustomerStores(output)
    stores.start_from(tables)
    report = collect_sorted_rows(stores.erase_dormant(CUTOFF))
    assert joined_lines == [[(2,), (3,), (3,)], []]
    assert report == [
        ("audit_scores", 2, 1, 1, 0, 100, 0),
        ("invoice_feed", 0, 0, 1, 1, -10, -10),
        ("invoice_lines", 2, 1, 5, 2, 50, 20),
        ("stored_scores", 2, 2, 1, 1, 100, 100),
    ]
    assert read_all_customer_ids(output) == {1, 2}
