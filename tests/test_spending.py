from claimgraph.definitions import get_sql_definition
from claimgraph.spending import markets, queries
from tests.support import assert_same_rows, make_claim, make_df, run_duckdb_query


def test_cobilling_is_independent_of_tile_and_shard_size(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(markets, "CODES_PER_TILE", 30)
    monkeypatch.setattr(markets, "BILLERS_PER_SHARD", 100)
    _, expected = run_duckdb_query(
        get_sql_definition(queries.procedure_cobilling), sample_dir
    )
    assert_same_rows(queries.procedure_cobilling(spark, sample_dir), expected)


def test_cobilling_includes_billers_with_the_most_codes(spark):
    rows = [make_claim(f"wide{i}", code=code) for i in range(4) for code in "ABCDEF"]
    rows += [make_claim("narrow", code=code) for code in "AB"] + [
        make_claim("single", code="C")
    ]
    assert_same_rows(
        markets.find_cobilled_procedures(make_df(spark, rows)),
        [("A", "B", 5, 5, 5, 1.2)],
    )


def test_half_market_share_threshold_is_inclusive(spark):
    rows = [
        make_claim(npi, paid=paid)
        for npi, paid in (("A", 0.3), ("B", 0.1), ("C", 0.2), ("D", -5.0))
    ]
    market = markets.compute_market_concentration(make_df(spark, rows)).first()
    assert (market.billers, market.top_share, market.billers_for_half) == (3, 0.5, 1)
