"""Uploaded CSV: the file reader drops malformed lines under any projection; the line parser agrees."""

import os
import tempfile

from pyspark.sql import functions as F

from gridload.sources.csv import malformed_lines, parse_trip_lines, read_trip_csv

HEADER = "medallion,hack_license,vendor_id,rate_code,store_and_fwd_flag,pickup_datetime,dropoff_datetime,passenger_count,trip_time_in_secs,trip_distance,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude"
# Made-up trip lines: a good one, one with a quoted comma, 13 and 15 fields, a junk line.
GOOD = "A,B,CMT,1,N,2013-01-04 12:00:00,2013-01-04 12:10:00,2,600,1.00,-73.97,40.77,-73.98,40.76"
QUOTED = 'A,B,"CMT, NY",1,,2013-01-04 12:00:00,2013-01-04 12:10:00,3,600,.70,-73.97,40.77,-73.98,40.76'
SHORT = "A,B,CMT,1,N,2013-01-04 12:00:00,2013-01-04 12:10:00,2,600,-73.97,40.77,-73.98,40.76"
LONG = "A,B,CMT,1,N,2013-01-04 12:00:00,2013-01-04 12:10:00,2,600,1.00,-73.97,40.77,-73.98,14,40.76"
JUNK = "x" * 700


def test_file_reader_drops_malformed_lines_under_any_projection(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "upload.csv"), "w") as f:
        f.write("\n".join([" " + HEADER.upper(), GOOD, "", QUOTED, SHORT, LONG, JUNK]) + "\n")
    df = read_trip_csv(spark, folder)
    assert df.count() == 2
    assert df.select("passenger_count").count() == 2
    assert sorted(r.vendor_id for r in df.select("vendor_id").collect()) == ["CMT", "CMT, NY"]
    assert read_trip_csv(spark, folder, drop_malformed=False).count() == 5


def test_line_parser_and_quarantine_split_the_lines(spark):
    lines = [GOOD, "", QUOTED, SHORT, LONG, JUNK]
    rows = [("u.csv", 1, HEADER)] + [("u.csv", i + 2, t) for i, t in enumerate(lines)] + [("u.csv", 2, GOOD)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    scan = parse_trip_lines(df)
    kept = parse_trip_lines(df, drop_malformed=True)
    bad = malformed_lines(df)
    assert scan.count() == 5
    assert sorted(r.line_no for r in kept.collect()) == [2, 4]
    assert sorted((r.line_no, r.fields) for r in bad.collect()) == [(5, 13), (6, 15), (7, 1)]
    short = scan.where(F.col("line_no") == 5).first()
    assert short.dropoff_latitude is None and short.store_and_fwd_flag == "N"
    assert kept.where(F.col("line_no") == 4).first().store_and_fwd_flag is None


def test_quotes_count_the_same_in_lines_and_files(spark):
    # Made-up lines: doubled quotes, a backslash before the closing quote, a quote inside a field, one field too few.
    doubled = GOOD.replace("CMT", '"say ""hi"", NY"')
    backslash = GOOD.replace("CMT", '"C:\\"')
    inside = GOOD.replace("CMT", '5" NY')
    lines = [doubled, backslash, inside, SHORT.replace("CMT", '5" NY')]
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "upload.csv"), "w") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")
    frame = spark.createDataFrame([("u.csv", i + 2, t) for i, t in enumerate(lines)], "file_name string, line_no long, line string")
    vendors = sorted(['say "hi", NY', "C:\\", '5" NY'])
    assert sorted(r.vendor_id for r in read_trip_csv(spark, folder).collect()) == vendors
    assert sorted(r.vendor_id for r in parse_trip_lines(frame, drop_malformed=True).collect()) == vendors
    assert [(r.line_no, r.fields) for r in malformed_lines(frame).collect()] == [(5, 13)]
