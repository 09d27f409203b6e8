"""Delta-maintained stream reports: a late row that precedes an id's counted
row must retract the old contribution and add its own."""

import datetime as dt
import os

from parcela.sources import LISTINGS_SCHEMA
from parcela.streaming import reports


def _row(id_, ts, offer, price, area="50", district="Praha", lat="50.0", lon="14.4"):
    vals = {f.name: None for f in LISTINGS_SCHEMA.fields}
    vals.update(id=id_, ingested_at=ts, data_offerType=offer, data_type="apartment", data_priceTotal=price,
                data_livingArea=area, data_district=district, data_gpsCoord_lat=lat, data_gpsCoord_lon=lon,
                run_id="r", data_url="u", createdAt="2024-01-01T00:00:00Z")
    return tuple(vals[f.name] for f in LISTINGS_SCHEMA.fields)


def test_late_earlier_row_replaces_the_counted_one(spark, scratch):
    t = dt.datetime(2025, 6, 1, 12)
    landing, warehouse = os.path.join(scratch, "landing"), os.path.join(scratch, "warehouse")
    first = [
        _row("a", t, "sale", "5000000"),                      # 100000 per m2, counted as sale
        _row("b", t, "rent", "15000"),                        # 300 per m2, counted as rent
        _row("c", t, "rent", "15000", area=""),               # area missing: not counted
        _row(None, t, "rent", "20000"),                       # NULL id is one listing
    ]
    second = [
        _row("a", t - dt.timedelta(hours=1), "rent", "10000"),  # loaded earlier: a becomes a 200 rent
        _row("b", t + dt.timedelta(hours=1), "sale", "1"),      # loaded later: ignored
        _row(None, t - dt.timedelta(days=1), "sale", "6000000"),  # NULL id's survivor moves to sale
    ]
    spark.createDataFrame(first, LISTINGS_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "w1"))
    out1 = {r.offer_type: (round(r.avg_price_per_m2, 6), r.count_rows)
            for r in reports.stream_offer_price_summary(spark, landing, warehouse).collect()}
    assert out1 == {"sale": (100000.0, 1), "rent": (round((300 + 400) / 2, 6), 2)}
    spark.createDataFrame(second, LISTINGS_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "w2"))
    out2 = {r.offer_type: (round(r.avg_price_per_m2, 6), r.count_rows)
            for r in reports.stream_offer_price_summary(spark, landing, warehouse).collect()}
    assert out2 == {"rent": (250.0, 2), "sale": (120000.0, 1)}


def test_missing_report_counts_survivors_only(spark, scratch):
    t = dt.datetime(2025, 6, 1, 12)
    landing, warehouse = os.path.join(scratch, "landing"), os.path.join(scratch, "warehouse")
    spark.createDataFrame([_row("a", t, "sale", "")], LISTINGS_SCHEMA).write.parquet(os.path.join(landing, "w1"))
    reports.stream_missing_value_report(spark, landing, warehouse).collect()
    spark.createDataFrame([_row("a", t - dt.timedelta(hours=1), "sale", "100", lat=None), _row("b", t, "sale", "1")],
                          LISTINGS_SCHEMA).write.parquet(os.path.join(landing, "w2"))
    got = {r.column_name: (r.nulls, r.total, r.null_pct)
           for r in reports.stream_missing_value_report(spark, landing, warehouse).collect()}
    assert got["data_priceTotal"] == (0, 2, 0.0)
    assert got["data_gpsCoord_lat"] == (1, 2, 50.0)
