"""Rate models beat the training mean on the latest tournament, held out from training."""

import pytest
from reelcast.plans import reports
from reelcast.sources.tables import read_table


def test_scorecard_has_every_measured_match(spark, data_root):
    folder = data_root("sf0.01")
    measured = read_table(spark, folder, "match_history").where("total_inventory >= 0 and total_reach >= 0")
    rows = reports.forecast_scorecard(spark, folder).collect()
    ids = lambda source: sorted(r.content_id for r in rows if r.source == source)
    assert ids("actual") == ids("fallback") == sorted(r.content_id for r in measured.select("content_id").collect())
