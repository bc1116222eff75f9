"""Test approximate aggregations and random sampling against exact counts."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from lapsewatch.catalog import load_reference_sql
from lapsewatch.plans.campaigns.draws import AUDIENCE_SCHEMA, compare_arms
from lapsewatch.plans.campaigns.queries import campaign_uplift
from lapsewatch.plans.cleaning.lines import get_dated_purchases
from lapsewatch.plans.exploration.queries import (
    approx_active_customers,
    approx_dominant_keys,
    approx_line_profile,
)
from lapsewatch.plans.scoring.queries import approx_rfm_scores
from lapsewatch.sources.tables import read_stored_segments
from tests.builders import frame, make_line, write_data_folder, write_parquet


@pytest.fixture(params=["large_shop", "awkward_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def segments(spark, shop):
    return read_stored_segments(spark, shop)


def share_in_lower_half(population, sample, order: list[str]) -> float:
    lower_half = population.sort_values(order).customer_id[: len(population) // 2]
    return sample.customer_id.isin(lower_half).mean()


def test_arms_are_compared_by_response_rate(spark):
    arms = spark.range(101).selectExpr(
        "id AS customer_id",
        "if(id = 100, 'no control', 'offer') AS recommended_action",
        "if(id < 20, 'control', 'target') AS arm",
        "TIMESTAMP_NTZ '2024-01-01' AS sent_at",
    )
    buyers = [0, 0, 1, *range(20, 48), 500]
    comparison = compare_arms(
        arms,
        get_dated_purchases(
            frame(spark, [make_line(customer) for customer in [*buyers, None]])
        ),
    )
    no_control, offer = sorted(comparison.collect())
    assert offer[1:7] == (80, 28, 280, 20, 2, 30)
    assert (offer.uplift, offer.z_score) == pytest.approx(
        (0.25, 0.25 / (0.3 * 0.7 * (1 / 80 + 1 / 20)) ** 0.5)
    )
    assert (no_control.uplift, no_control.z_score) == (None, None)


def test_campaign_uplift_recovers_known_effect_from_stored_arms(spark, tmp_path):
    sent_at = datetime(2024, 6, 1, 9)
    one_second = timedelta(seconds=1)
    arms = [
        (customer, sent_at, "control" if customer < 200 else "target", "offer")
        for customer in range(1200)
    ]
    write_parquet(
        tmp_path / "campaign_audiences.parquet",
        [dict(zip(AUDIENCE_SCHEMA, arm)) for arm in arms],
        AUDIENCE_SCHEMA,
    )
    # All control customers buy just before the campaign. Once it is sent, 10% of control and 30% of target customers buy.
    sales = [(customer, sent_at - one_second) for customer in range(200)]
    sales += [(customer, sent_at) for customer in range(180, 500)]
    feed = [
        make_line(*sale, line_id=line_id, posted_at=sent_at + one_second)
        for line_id, sale in enumerate(sales)
    ]
    (offer,) = campaign_uplift(
        spark, write_data_folder(tmp_path, invoice_feed=feed + feed[-9:])
    ).collect()
    assert (offer.control_buyers, offer.target_buyers, offer.target_revenue) == (
        20,
        300,
        3000,
    )
    assert offer.uplift == pytest.approx(0.2) and offer.z_score > 5
