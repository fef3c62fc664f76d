import pytest

from tests.oracle import assert_same, duck
from webloom.plans import collection as plans

JOBS = [
    "derivative_load", "top_domains", "distinct_domains", "crawl_date_range", "domain_column_counts",
    "top_domains_in_range", "domain_rows", "date_range_rows", "crawl_frequency", "crawl_frequency_weekly",
    "crawl_frequency_daily", "crawl_frequency_multi_month", "crawl_frequency_quarterly",
    "crawl_frequency_yearly", "crawl_frequency_hourly", "crawl_frequency_all_columns", "domain_totals",
    "peak_crawl_count", "legend_sizes", "bucket_ordinals", "crawl_series",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_duckdb_sql(spark, name, which, request):
    tables = request.getfixturevalue(which)
    df = getattr(plans, name)(spark, tables)
    assert_same(df, duck(tables), getattr(plans, f"{name}_SQL"))


def test_unparsed_dates_are_reported(spark, sf001, scratch):
    table = plans.derivative_load(spark, sf001, report=f"{scratch}/unparsed")
    reported = spark.read.parquet(f"{scratch}/unparsed")
    assert reported.count() == table.where("crawl_date is null").count() > 0


def test_overview_takes_its_size_and_period(spark, sf001):
    rows = plans.crawl_frequency(spark, sf001, n=3, start="2015-01-01", end="2016-12-31").collect()
    assert len({r["domain"] for r in rows}) == 3
    assert {r["bucket"].year for r in rows} <= {2015, 2016}


def test_range_end_is_an_instant_unless_whole_day_asked(spark):
    from webloom.operators.collection import date_range_filter
    # Crawl times made up for the test.
    df = spark.createDataFrame([("2019-12-31 00:00:00",), ("2019-12-31 12:00:00",), ("2020-01-01 00:00:00",),
                                (None,)], "t string").selectExpr("CAST(t AS timestamp) AS crawl_date")
    assert date_range_filter(df, None, "2019-12-31").count() == 1
    assert date_range_filter(df, None, "2019-12-31", end_of_day=True).count() == 2
    assert date_range_filter(df, "2019-12-31 06:00:00", None).count() == 2
