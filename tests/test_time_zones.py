"""Watermark logic does not depend on the session time zone."""

from __future__ import annotations

from starledger.plans import feed_audits


def test_watermark_reports_ignore_session_time_zone(spark, sf_small):
    jobs = (feed_audits.new_data, feed_audits.watermark_state, feed_audits.late_orders, feed_audits.extract_increment)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([sorted(map(tuple, job(spark, sf_small).collect()), key=repr) for job in jobs])
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
