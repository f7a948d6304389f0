"""Edge cases of decoding, shifts, coercion and windows, on small rows built here."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftboard.functions import assign_shift, coerce_int, production_date
from shiftboard.operators.archive import parse_archive_lines
from shiftboard.operators.decode import decode_reports
from shiftboard.operators.reports import valid_reports
from shiftboard.operators.totals import plant_zone_shift_totals, shift_failure_totals
from shiftboard.operators.windows import sliding_failure_counts

BASE = '{"machine":1,"failure":2,"posx":3,"posy":4,"timestamp":1607587200}'


def messages(spark, payloads):
    rows = [(i, 0, dt.datetime(2020, 12, 10, 8, 0, 1), None if p is None else p.encode()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, broker_ts timestamp, value binary")


def decoded_rows(spark, payloads):
    out = decode_reports(messages(spark, payloads)).orderBy("msg_offset").collect()
    return [(r.machine, r.failure, r.posx, r.posy, r.epoch_seconds) for r in out]


def test_decode_field_errors_stay_local(spark):
    payloads = [
        BASE,
        '{"machine":1,"failure":2,"posx":3,"posy":4,"timestamp":1607587200,"note":"ünïcode"}',
        '{"machine":1,"posx":3,"posy":4,"timestamp":1607587200}',
        '{"machine":"1","failure":2,"posx":3,"posy":4,"timestamp":1607587200}',
        '{"machine":1,"failure":2,"posx":3.5,"posy":4,"timestamp":1607587200}',
        '{"machine":1,"failure":2,"posx":3,"posy":4,"timestamp":2147483648}',
        '{"machine":2147483648,"failure":2,"posx":1e2,"posy":null,"timestamp":1607587200}',
        '{ "timestamp": 1607587200, "posy": 4, "posx": 3, "failure": 2, "machine": 1 }',
    ]
    assert decoded_rows(spark, payloads) == [
        (1, 2, 3, 4, 1607587200),
        (1, 2, 3, 4, 1607587200),
        (1, None, 3, 4, 1607587200),
        (None, 2, 3, 4, 1607587200),
        (1, 2, None, 4, 1607587200),
        (1, 2, 3, 4, 2147483648),
        (None, 2, None, None, 1607587200),
        (1, 2, 3, 4, 1607587200),
    ]


def test_decode_unreadable_gives_all_nulls(spark):
    # Made-up broken payloads: truncated JSON, plain text, arrays, the literal null.
    payloads = [None, "", "not json", '{"machine":294,"failure":15,"posx":', "null", "[1,2]", '"text"', "{}"]
    assert decoded_rows(spark, payloads) == [(None,) * 5] * len(payloads)


def test_event_time_out_of_range_is_null(spark):
    payloads = [
        '{"machine":1,"failure":2,"posx":3,"posy":4,"timestamp":1607587200000}',
        '{"machine":1,"failure":2,"posx":3,"posy":4,"timestamp":253402300800}',
        '{"machine":1,"failure":2,"posx":3,"posy":4,"timestamp":-62135596800}',
    ]
    decoded = decode_reports(messages(spark, payloads)).orderBy("msg_offset")
    rows = decoded.select(F.col("event_time").isNull().alias("no_time"), "epoch_seconds").collect()
    # Milliseconds sent as seconds land past year 9999; year 1 is still in range.
    assert [r.no_time for r in rows] == [True, True, False]
    assert all(r.epoch_seconds is not None for r in rows)


def test_copies_of_an_offset_count_once(spark):
    df = messages(spark, [BASE, BASE])
    doubled = df.unionByName(df.where(F.col("msg_offset") == 0))
    totals = shift_failure_totals(valid_reports(decode_reports(doubled))).collect()
    assert [(r.id_failure, r.fail_count, r.shift) for r in totals] == [(2, 2, 2)]


def test_shift_boundaries(spark):
    cases = [
        (1607558400, 1, "2020-12-10"),
        (1607587199, 1, "2020-12-10"),
        (1607587200, 2, "2020-12-10"),
        (1607615999, 2, "2020-12-10"),
        (1607616000, 3, "2020-12-10"),
        (1607644799, 3, "2020-12-10"),
        (1607644800, 1, "2020-12-11"),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s bigint").select(F.timestamp_seconds("s").alias("t"))
    got = df.select(assign_shift(F.col("t")).alias("shift"), production_date(F.col("t")).alias("d")).collect()
    assert [(r.shift, None if r.d is None else r.d.isoformat()) for r in got] == [(c[1], c[2]) for c in cases]


def test_shift_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1607587200,)], "s bigint").select(F.timestamp_seconds("s").alias("t"))
        r = df.select(assign_shift(F.col("t")).alias("shift"), production_date(F.col("t")).alias("d")).first()
        assert (r.shift, r.d.isoformat()) == (2, "2020-12-10")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_plant_zone_keeps_repeated_local_hour_apart(spark):
    # Both instants read 02:30 in Berlin on the night the clocks go back.
    payloads = [
        '{"machine":1,"failure":2,"posx":3,"posy":4,"timestamp":1603585800}',
        '{"machine":1,"failure":2,"posx":3,"posy":4,"timestamp":1603589400}',
    ]
    rows = plant_zone_shift_totals(decode_reports(messages(spark, payloads)), "Europe/Berlin").collect()
    assert [(r.stat_date.isoformat(), r.shift, r.fail_count) for r in rows] == [("2020-10-25", 1, 2)]


def test_window_boundary_rows(spark):
    payloads = [
        '{"machine":1,"failure":1,"posx":0,"posy":0,"timestamp":1607587199}',
        '{"machine":1,"failure":1,"posx":0,"posy":0,"timestamp":1607587200}',
    ]
    rows = sliding_failure_counts(valid_reports(decode_reports(messages(spark, payloads)))).collect()
    assert len(rows) == 10 and all(r.cnt == 1 for r in rows)
    shift1 = sorted(r.window_start.strftime("%H:%M") for r in rows if r.shift == 1)
    shift2 = sorted(r.window_start.strftime("%H:%M") for r in rows if r.shift == 2)
    assert shift1 == ["07:55", "07:56", "07:57", "07:58", "07:59"]
    assert shift2 == ["07:56", "07:57", "07:58", "07:59", "08:00"]


def test_coerce_like_the_form(spark):
    texts = ["12px", "3.7", " 7", "-2", "+5", "0x1A", "abc", "", None, "\t9", "99999999999", "１２", "2 xxxxxxxx"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(coerce_int(F.col("t")).alias("v")).collect()]
    assert got == [12, 3, 7, -2, 5, 0, None, None, None, 9, None, None, 2]


def test_archive_lines_parse_strictly(spark):
    lines = [
        "2026-02-23T19:59:54.000Z,453,10,2,6,1771876794",
        ",,,,,",
        ",148,8,19,15,",
        "2026-02-30T19:59:54.000Z,3.7,x,2147483648,-1,1",
        "2026-02-23 19:59:54,1,2,3,4,5",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = parse_archive_lines(df).collect()
    assert rows[0].event_time == dt.datetime(2026, 2, 23, 19, 59, 54)
    assert (rows[0].machine, rows[0].failure, rows[0].posx, rows[0].posy, rows[0].epoch_seconds) == (453, 10, 2, 6, 1771876794)
    assert all(v is None for v in rows[1])
    assert rows[2].event_time is None and rows[2].machine == 148
    assert (rows[3].event_time, rows[3].machine, rows[3].failure, rows[3].posx, rows[3].posy) == (None, None, None, None, -1)
    assert rows[4].event_time is None


# Made-up payloads: valid reports, wrong types, out-of-range numbers, extra keys, garbage.
FIELD_VALUES = st.one_of(
    st.integers(min_value=-(2**31), max_value=2**31 - 1),
    st.integers(min_value=2**31, max_value=2**40),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(alphabet="0123456789", min_size=1, max_size=4),
    st.none(),
    st.booleans(),
)
REPORT_KEYS = ["machine", "failure", "posx", "posy", "timestamp"]


@st.composite
def payloads(draw):
    kind = draw(st.sampled_from(["object", "object", "object", "garbage", "array"]))
    if kind == "garbage":
        return draw(st.sampled_from(["", "not json", '{"machine":1,', "null", "42", '"x"']))
    if kind == "array":
        return "[1, 2]"
    keys = draw(st.lists(st.sampled_from(REPORT_KEYS + ["note", "Machine"]), unique=True))
    obj = {k: draw(FIELD_VALUES) for k in keys}
    text = json.dumps(obj, separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    return text


def expected_fields(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return (None,) * 5
    if not isinstance(obj, dict):
        return (None,) * 5
    out = []
    for key, bits in zip(REPORT_KEYS, [32, 32, 32, 32, 64]):
        v = obj.get(key)
        ok = isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)
        out.append(v if ok else None)
    return tuple(out)


@settings(max_examples=25, deadline=None)
@given(st.lists(payloads(), min_size=1, max_size=30))
def test_decode_matches_a_plain_json_reading(spark, texts):
    got = decoded_rows(spark, texts)
    assert got == [expected_fields(t) for t in texts]


def test_lookup_takes_request_text_as_values_only(spark):
    from shiftboard.operators.statistics import shift_statistics_lookup

    stats = spark.createDataFrame(
        [(1, 5, dt.date(2026, 3, 4), 2), (2, 6, dt.date(2026, 3, 4), 2), (1, 7, dt.date(2026, 3, 4), 1)],
        "id_failure bigint, fail_count bigint, stat_date date, shift bigint",
    )
    assert sorted(r.id_failure for r in shift_statistics_lookup(stats, "2", "2026-03-04").collect()) == [1, 2]
    assert shift_statistics_lookup(stats, " 2 ", "2026-03-04").count() == 2
    # Made-up hostile or broken request parameters.
    for shift, date in [
        ("2; DELETE FROM shift_statistics", "2026-03-04"),
        ("2", "2026-03-04' OR '1'='1"),
        ("abc", "2026-03-04"),
        ("2", "2026-02-30"),
        ("2", "04.03.2026"),
        (None, "2026-03-04"),
        ("2", None),
        ("3", "2026-03-04"),
    ]:
        assert shift_statistics_lookup(stats, shift, date).count() == 0, (shift, date)


def test_only_whole_json_objects_decode(spark):
    from shiftboard.operators.decode import decode_messages

    # Deliberately broken payloads, made up for this test, and one good one with a nested field.
    good = '{"machine":1,"failure":2,"posx":3,"posy":4,"timestamp":1772409600}'
    broken = [good + " xyz", good + "}", good + good, good.replace('"', "'"), good.replace("3", "NaN")]
    nested = good[:-1] + ',"extra":{"a":1}}'
    rows = [(i, text.encode()) for i, text in enumerate([*broken, good, nested])]
    decoded = decode_messages(spark.createDataFrame(rows, "msg_offset long, value binary")).orderBy("msg_offset").collect()
    assert [r.failure for r in decoded] == [None] * len(broken) + [2, 2]


def test_numbers_at_the_edges(spark):
    from pyspark.sql import functions as F

    from shiftboard.functions.coerce import is_clean_int
    from shiftboard.operators.statistics import parse_shift_param

    assert parse_shift_param("9223372036854775808") is None
    assert parse_shift_param("2") == 2
    texts = spark.createDataFrame([("12",), ("12\n",)], "t string")
    assert [r.ok for r in texts.select(is_clean_int(F.col("t")).alias("ok")).collect()] == [True, False]
