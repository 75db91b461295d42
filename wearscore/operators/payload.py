"""Upload messages: JSON arrays of user documents, each carrying its own history.

A message is parsed once into a variant. Every section of a user document is
read with ``try_variant_get`` paths (absent keys give SQL NULL, an explicit JSON
null gives a variant null, so "absent" and "null" stay apart). All per-document
work is row-local: validation, series records, heart objects with their sample
statistics, sleep logs, the calendar range and the profile are higher-order
expressions over the document's own arrays. They are emitted as one array of
uniform *events* and exploded once, so building the daily table of every
document takes a single parse and a single ``groupBy(msg_id, user_pos, day)``.

The per-document expressions are large, so they are written as SQL expression
text (one JVM call each) and staged in three projections -- extract fields from
the variant, derive status and parts, emit events -- so that each piece is
evaluated once per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearscore.functions.parsing import (
    is_number_sql,
    number_sql,
    reading_time_sql,
    sql_literal,
)
from wearscore.series import FIRST_SERIES, SERIES_NAMES, SLEEP_MINUTE_STAGES, SPINE_SERIES, STATS_SERIES

KEYS = ["msg_id", "user_pos"]
PROFILE_FIELDS = ("dateOfBirth", "gender", "weight", "height")
PROFILE_COLUMNS = ("age", "gender", "weight", "height", "bmi")


# ---- SQL text helpers -----------------------------------------------------

def _vget(v: str, path: str, dtype: str = "variant") -> str:
    return f"try_variant_get({v}, {sql_literal(path)}, '{dtype}')"


def _vhas(v: str, path: str) -> str:
    return f"({_vget(v, path)} IS NOT NULL)"


def _vtext(v: str, path: str) -> str:
    return _vget(v, path, "string")


def _vlist(v: str, path: str) -> str:
    return _vget(v, path, "array<variant>")


def _key(name: str) -> str:
    return f'$["{name}"]'


def _bad_number(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT {is_number_sql(x)})"


def _bad_time(x: str) -> str:
    return f"({x} IS NOT NULL AND {reading_time_sql(x)} IS NULL)"


def _false_if_null(x: str) -> str:
    return f"coalesce({x}, false)"


def _series_column(name: str) -> str:
    return f"s_{name}"


def _value_keys(col: str) -> str:
    return (
        f"array_distinct(flatten(transform({col}, r -> "
        f"coalesce(map_keys(r.vf), CAST(array() AS ARRAY<STRING>)))))"
    )


# ---- messages -------------------------------------------------------------

def _empty_variant_list() -> Column:
    return F.try_variant_get(F.parse_json(F.lit("[]")), "$", "array<variant>")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Adds ``docs`` (array of user documents) and ``reason`` for unusable values.

    A JSON array is a message; '{}' and the JSON string '""' are empty
    messages. Other JSON values are ``not_array``; text that does not parse
    (empty, truncated, or with more text after the value) is ``not_json``.
    Surrounding white space does not matter.

    The parser would stop before text that follows the value, so the value is parsed
    as the first of two elements, of which the second is its own hash. Each
    document becomes a variant of its own: a message may have any size, a document
    as much as a variant holds (128 MB). Where an object repeats a key, the last
    value counts; this is a setting of the session, which this function turns on.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64("value").cast("string")
    framed = F.concat(F.lit("["), F.col("value"), F.lit(',["'), mark, F.lit('"]]'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = messages.withColumn("_arrays", F.from_json(framed, "array<array<variant>>", strict))
    docs = F.when(F.try_variant_get(F.get(F.get("_arrays", F.lit(1)), F.lit(0)), "$", "string") == mark, F.get("_arrays", F.lit(0)))
    parsed = parsed.withColumn("_docs", docs)
    # Few values are no arrays; only these are parsed again.
    other = F.try_parse_json(F.when(F.col("_docs").isNull(), framed))
    parsed = parsed.withColumn("_other", F.when(F.try_variant_get(other, "$[1][0]", "string") == mark, other))
    empty_object = F.size(F.try_variant_get("_other", "$[0]", "map<string,variant>")) == 0
    empty_string = F.try_variant_get("_other", "$[0]", "string") == ""
    docs = F.coalesce("_docs", F.when(empty_object | empty_string, _empty_variant_list()))
    reason = F.when(F.col("_docs").isNull() & F.col("_other").isNull(), F.lit("not_json")).when(docs.isNull(), F.lit("not_array"))
    return parsed.select(*messages.columns, docs.alias("docs"), reason.alias("reason"))


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Records that are not usable messages: msg_id, reason, value_length."""
    return classify_messages(messages).filter(F.col("reason").isNotNull()).select(
        "msg_id", "reason", F.length("value").cast("int").alias("value_length")
    )


def message_users(messages: DataFrame) -> DataFrame:
    """One row per array element, and one without position for each message that has none.

    Columns: msg_id, user_pos, userid, doc (variant), reason and value_length of the
    message. ``userid`` is the element's userid as text (JSON text for non-strings), NULL
    when absent or when the element is not an object.
    """
    docs = classify_messages(messages).select(
        "msg_id", "reason", F.length("value").cast("int").alias("value_length"), F.posexplode_outer("docs").alias("user_pos", "doc"))
    is_object = F.try_variant_get("doc", "$", "struct<userid:variant>").isNotNull()
    return docs.select(
        "msg_id",
        F.col("user_pos").cast("int").alias("user_pos"),
        F.when(is_object, F.try_variant_get("doc", "$.userid", "string")).alias("userid"),
        "doc",
        "reason",
        "value_length",
    )


def split_users(messages: DataFrame) -> DataFrame:
    """One row per element of each usable message: msg_id, user_pos, userid, doc (variant)."""
    return message_users(messages).filter("user_pos is not null").drop("reason", "value_length")


# ---- stage 1: fields out of the variant -----------------------------------

def _record_sql(list_sql: str) -> str:
    vf = (
        f"transform_values(map_filter({_vget('r', '$', 'map<string,variant>')}, "
        f"(k, x) -> startswith(k, 'value')), (k, x) -> {_vtext('x', '$')})"
    )
    return (
        f"transform({list_sql}, r -> named_struct("
        f"'has_dt', {_vhas('r', '$.dateTime')}, 'dt', {_vtext('r', '$.dateTime')}, 'vf', {vf}))"
    )


def _heart_sql() -> str:
    head = '$["activities-heart"][0]'
    dataset = '$["activities-heart-intraday"].dataset'
    samples = (
        f"transform({_vlist('o', dataset)}, s -> named_struct("
        f"'time', {_vtext('s', '$.time')}, 'value', {_vtext('s', '$.value')}))"
    )
    return (
        f"transform({_vlist('doc', _key('heartrate'))}, o -> named_struct("
        f"'has_dt', {_vhas('o', head + '.dateTime')}, 'dt', {_vtext('o', head + '.dateTime')}, "
        f"'has_dataset', {_vhas('o', dataset)}, 'samples', {samples}, "
        f"'resting_present', {_vhas('o', head + '.value.restingHeartRate')}, "
        f"'resting', {_vtext('o', head + '.value.restingHeartRate')}))"
    )


def _sleep_sql() -> str:
    stages = ", ".join(
        f"'{s}', {_vtext('lg', f'$.levels.summary.{s}.minutes')}" for s in SLEEP_MINUTE_STAGES
    )
    return (
        f"transform({_vlist('doc', _key('sleep'))}, lg -> named_struct("
        f"'has_dos', {_vhas('lg', '$.dateOfSleep')}, 'has_main', {_vhas('lg', '$.isMainSleep')}, "
        f"'has_levels', {_vhas('lg', '$.levels')}, 'dos', {_vtext('lg', '$.dateOfSleep')}, "
        f"'is_main', {_vget('lg', '$.isMainSleep', 'boolean')}, "
        f"'minutes_asleep', {_vtext('lg', '$.minutesAsleep')}, "
        f"'efficiency', {_vtext('lg', '$.efficiency')}, {stages}))"
    )


def extract_documents(users: DataFrame) -> DataFrame:
    """Every field the scoring reads, pulled out of each document variant once.

    Lists that are absent (or not lists) are NULL; inside them each record is
    a plain struct of presence flags and texts, so later steps never touch the
    variant again.
    """
    cols = {
        "is_object": f"({_vget('doc', '$', 'struct<userid:variant>')} IS NOT NULL)",
        "has_userid": _vhas("doc", "$.userid"),
        "userid_json": f"to_json({_vget('doc', '$.userid')})",
        "has_user": _vhas("doc", "$.user"),
        **{f"has_{k}": _vhas("doc", f"$.user.{k}") for k in PROFILE_FIELDS},
        "dob": _vtext("doc", "$.user.dateOfBirth"),
        "gender_v": _vget("doc", "$.user.gender"),
        "weight_t": _vtext("doc", "$.user.weight"),
        "height_t": _vtext("doc", "$.user.height"),
        **{
            _series_column(name): _record_sql(_vlist("doc", _key(key)))
            for key, name in SERIES_NAMES.items()
        },
        "hr": _heart_sql(),
        "sl": _sleep_sql(),
    }
    carried = [c for c in users.columns if c not in (*KEYS, "doc")]
    return users.select(*KEYS, *carried, *[F.expr(sql).alias(name) for name, sql in cols.items()])


# ---- stage 2: status and document parts -----------------------------------

def validation_status_sql() -> str:
    """missing_field, bad_value or valid, from the extracted columns."""
    missing = ["NOT is_object", "NOT has_userid", "NOT has_user"]
    missing += [f"NOT has_{k}" for k in PROFILE_FIELDS]
    missing += [f"{_series_column(n)} IS NULL" for n in SERIES_NAMES.values()]
    missing += ["hr IS NULL", "sl IS NULL"]
    bad: list[str] = []
    for name in SERIES_NAMES.values():
        s = _series_column(name)
        vk = _value_keys(s)
        missing.append(f"(size({s}) > 0 AND NOT exists({s}, r -> r.has_dt))")
        missing.append(f"(size({s}) > 0 AND NOT (array_contains({vk}, 'value') OR size({vk}) >= 2))")
        bad.append(f"exists({s}, r -> {_bad_time('r.dt')})")
        bad.append(f"exists({s}, r -> exists(map_values(r.vf), t -> {_bad_number('t')}))")
    missing.append("exists(hr, o -> NOT o.has_dt OR NOT o.has_dataset)")
    bad.append(f"exists(hr, o -> {_bad_time('o.dt')})")
    bad.append(f"exists(hr, o -> exists(o.samples, s -> {_bad_number('s.value')}))")
    missing.append("size(sl) = 0")
    missing += [f"NOT exists(sl, lg -> lg.{flag})" for flag in ("has_dos", "has_main", "has_levels")]
    bad.append(f"exists(sl, lg -> {_bad_time('lg.dos')})")
    bad += [_bad_number("weight_t"), _bad_number("height_t"), f"({number_sql('height_t')} = 0)"]
    any_missing = " OR ".join(_false_if_null(m) for m in missing)
    any_bad = " OR ".join(_false_if_null(b) for b in bad)
    return f"CASE WHEN {any_missing} THEN 'missing_field' WHEN {any_bad} THEN 'bad_value' ELSE 'valid' END"


def validate_users(users: DataFrame) -> DataFrame:
    """msg_id, user_pos, status for every split user document."""
    return extract_documents(users).select(*KEYS, F.expr(validation_status_sql()).alias("status"))


RECORD_TYPE = "ARRAY<STRUCT<series: STRING, seq: INT, ts: TIMESTAMP_NTZ, value: DOUBLE>>"


def series_records_sql() -> str:
    """All records of the seven series as one array of (series, seq, ts, value).

    A record with two or more 'value*' keys is in multi-value form and has a
    NULL value.
    """
    parts = []
    for name in SERIES_NAMES.values():
        s = _series_column(name)

        value = f"CASE WHEN size(r.vf) < 2 THEN {number_sql('r.vf.value')} END"
        parts.append(
            f"coalesce(transform({s}, (r, i) -> named_struct('series', '{name}', 'seq', i, "
            f"'ts', {reading_time_sql('r.dt')}, 'value', {value})), CAST(array() AS {RECORD_TYPE}))"
        )
    return f"concat({', '.join(parts)})"


def unnest_series(users: DataFrame) -> DataFrame:
    """Long series rows of valid documents: msg_id, user_pos, series, seq, ts, value."""
    x = extract_documents(users)
    valid = x.filter(F.expr(validation_status_sql()) == "valid")
    return valid.select(*KEYS, F.explode(F.expr(series_records_sql())).alias("r")).select(
        *KEYS, "r.series", "r.seq", "r.ts", "r.value"
    )


def heart_objects_sql() -> str:
    """Per heart object: seq, day, has_samples, sample min/max/mean, resting fields."""
    vals = f"filter(transform(o.samples, s -> {number_sql('s.value')}), x -> x IS NOT NULL)"
    staged = f"transform(hr, (o, i) -> named_struct('o', o, 'i', i, 'vals', {vals}))"
    return (
        f"transform({staged}, w -> named_struct("
        f"'seq', w.i, 'day', to_date({reading_time_sql('w.o.dt')}), "
        f"'has_samples', coalesce(size(w.o.samples), 0) > 0, "
        f"'bpm_min', array_min(w.vals), 'bpm_max', array_max(w.vals), "
        f"'bpm_mean', CASE WHEN size(w.vals) > 0 THEN aggregate(w.vals, 0D, (a, x) -> a + x) / size(w.vals) END, "
        f"'resting_present', w.o.resting_present, 'resting', {number_sql('w.o.resting')}))"
    )


def sleep_logs_sql() -> str:
    """Per sleep log: seq, day, is_main and the numeric fields the daily table uses."""
    stages = ", ".join(
        f"'levels_summary_{s}_minutes', {number_sql(f'lg.{s}')}" for s in SLEEP_MINUTE_STAGES
    )
    return (
        f"transform(sl, (lg, i) -> named_struct('seq', i, 'day', to_date({reading_time_sql('lg.dos')}), "
        f"'is_main', coalesce(lg.is_main, false), "
        f"'minutes_asleep', {number_sql('lg.minutes_asleep')}, "
        f"'efficiency', {number_sql('lg.efficiency')}, {stages}))"
    )


def gender_sql(g: str) -> str:
    """Gender code of a variant: 0 for a list starting with exactly 'FEMALE', else 1."""
    arr = _vget(g, "$", "array<variant>")
    return (
        f"CASE WHEN {g} IS NULL THEN NULL WHEN {arr} IS NOT NULL AND size({arr}) = 0 THEN NULL "
        f"WHEN {arr} IS NOT NULL AND schema_of_variant({_vget(g, '$[0]')}) = 'STRING' "
        f"AND {_vtext(g, '$[0]')} = 'FEMALE' THEN 0 ELSE 1 END"
    )


def profile_sql(as_of_year: int) -> str:
    """age, gender, weight, height, bmi from the document's user object."""
    w, h = number_sql("weight_t"), number_sql("height_t")
    year = "substring(dob, 1, 4)"
    return (
        f"named_struct('age', CAST(CASE WHEN {year} RLIKE '^[0-9]{{4}}$' THEN {int(as_of_year)} - CAST({year} AS INT) END AS INT), "
        f"'gender', CAST({gender_sql('gender_v')} AS INT), 'weight', {w}, 'height', {h}, "
        f"'bmi', try_divide({w}, ({h} / 100D) * ({h} / 100D)))"
    )


def empty_series_sql() -> str:
    """Series other than calories that are present as empty lists."""
    terms = [
        f"CASE WHEN size({_series_column(n)}) = 0 THEN 1 ELSE 0 END"
        for n in SERIES_NAMES.values()
        if n != SPINE_SERIES
    ]
    return " + ".join(terms)


def document_parts(users: DataFrame, as_of_year: int) -> DataFrame:
    """Status and parsed parts of every document, one projection over extracted fields."""
    x = extract_documents(users)
    exprs = {
        "status": validation_status_sql(),
        "records": series_records_sql(),
        "hearts": heart_objects_sql(),
        "sleeps": sleep_logs_sql(),
        "prof": profile_sql(as_of_year),
        "empty_series": empty_series_sql(),
    }
    carried = [c for c in users.columns if c not in (*KEYS, "doc")]
    parts = x.select(*KEYS, *carried, "userid_json", *[F.expr(s).alias(n) for n, s in exprs.items()])
    spine = (
        f"transform(filter(records, r -> r.series = '{SPINE_SERIES}' AND r.ts IS NOT NULL), "
        f"r -> to_date(r.ts))"
    )
    parts = parts.withColumn("spine", F.expr(spine))
    return parts.withColumns({"first_day": F.array_min("spine"), "last_day": F.array_max("spine")}).drop("spine")


# ---- stage 3: events ------------------------------------------------------

# Uniform event layout: one row kind per section, unused fields NULL.
EVENT_FIELDS: list[tuple[str, str]] = [
    ("kind", "STRING"),
    ("day", "DATE"),
    ("last_day", "DATE"),
    ("ts", "TIMESTAMP_NTZ"),
    ("seq", "INT"),
    ("series", "STRING"),
    ("value", "DOUBLE"),
    ("bpm_min", "DOUBLE"),
    ("bpm_max", "DOUBLE"),
    ("bpm_mean", "DOUBLE"),
    ("resting", "DOUBLE"),
    ("resting_present", "BOOLEAN"),
    ("minutes_asleep", "DOUBLE"),
    ("efficiency", "DOUBLE"),
    *[(f"levels_summary_{s}_minutes", "DOUBLE") for s in SLEEP_MINUTE_STAGES],
    ("userid", "STRING"),
    ("userid_json", "STRING"),
    ("status", "STRING"),
    ("reason", "STRING"),
    ("value_length", "INT"),
    ("n_resting_imputed", "INT"),
    ("n_repeated_main_sleep", "INT"),
    ("n_repeated_heart_day", "INT"),
    ("n_empty_series", "INT"),
    ("age", "INT"),
    ("gender", "INT"),
    ("weight", "DOUBLE"),
    ("height", "DOUBLE"),
    ("bmi", "DOUBLE"),
]
EVENT_TYPE = "ARRAY<STRUCT<" + ", ".join(f"{n}: {t}" for n, t in EVENT_FIELDS) + ">>"
MESSAGE_FIELDS = ("reason", "value_length")
QUALITY_COUNTS = ("n_resting_imputed", "n_repeated_main_sleep", "n_repeated_heart_day", "n_empty_series")


CALENDAR_KIND = "'c'"


def _event_sql(**values: str) -> str:
    return "named_struct(" + ", ".join(
        f"'{n}', CAST({values.get(n, 'NULL')} AS {t})" for n, t in EVENT_FIELDS
    ) + ")"


def _repeated_dates_sql(days: str) -> str:
    return f"size(filter(array_distinct({days}), d -> size(filter({days}, y -> y = d)) >= 2))"


def events_sql(fill_gaps: bool = True) -> str:
    """Every event of one document: a doc row, series records, heart objects
    with samples, main sleep logs and the calendar (with the profile).

    The calendar is one event with its first and last day or, without ``fill_gaps``, one
    event for each of its days that has any other event.
    Invalid documents give only their doc row. The quality counts cover every document.
    """
    valid = "status = 'valid'"
    heart_days = "transform(filter(hearts, o -> o.has_samples AND o.day IS NOT NULL), o -> o.day)"
    main_days = "transform(filter(sleeps, lg -> lg.is_main AND lg.day IS NOT NULL), lg -> lg.day)"
    counts = {
        "n_resting_imputed": "size(filter(hearts, o -> o.has_samples AND NOT o.resting_present))",
        "n_repeated_main_sleep": _repeated_dates_sql(main_days),
        "n_repeated_heart_day": _repeated_dates_sql(heart_days),
        "n_empty_series": "empty_series",
    }
    doc_row = _event_sql(
        kind="'d'", userid="userid", userid_json="userid_json", status="status", reason="reason", value_length="value_length",
        **counts,
    )
    readings = (
        "transform(filter(records, r -> r.ts IS NOT NULL), r -> "
        + _event_sql(kind="'r'", day="to_date(r.ts)", ts="r.ts", seq="r.seq", series="r.series", value="r.value")
        + ")"
    )
    heart_rows = (
        "transform(filter(hearts, o -> o.has_samples AND o.day IS NOT NULL), o -> "
        + _event_sql(kind="'h'", day="o.day", seq="o.seq", bpm_min="o.bpm_min", bpm_max="o.bpm_max",
                     bpm_mean="o.bpm_mean", resting="o.resting", resting_present="o.resting_present")
        + ")"
    )
    sleep_rows = (
        "transform(filter(sleeps, lg -> lg.is_main AND lg.day IS NOT NULL), lg -> "
        + _event_sql(kind="'s'", day="lg.day", seq="lg.seq", minutes_asleep="lg.minutes_asleep",
                     efficiency="lg.efficiency",
                     **{f"levels_summary_{s}_minutes": f"lg.levels_summary_{s}_minutes" for s in SLEEP_MINUTE_STAGES})
        + ")"
    )
    profile = {p: f"prof.{p}" for p in PROFILE_COLUMNS}
    if fill_gaps:
        calendar = f"filter(array({_event_sql(kind=CALENDAR_KIND, day='first_day', last_day='last_day', **profile)}), c -> c.day IS NOT NULL)"
    else:
        found = "array_distinct(concat(transform(records, r -> to_date(r.ts)), transform(hearts, o -> o.day), transform(sleeps, lg -> lg.day)))"
        calendar = f"transform(filter({found}, d -> d BETWEEN first_day AND last_day), d -> {_event_sql(kind=CALENDAR_KIND, day='d', **profile)})"
    body = f"concat({readings}, {heart_rows}, {sleep_rows}, {calendar})"
    return f"concat(array({doc_row}), CASE WHEN {valid} THEN {body} ELSE CAST(array() AS {EVENT_TYPE}) END)"


def message_events(users: DataFrame, as_of_year: int, fill_gaps: bool = True) -> DataFrame:
    """Exploded events of every user document, with one calendar event per day.

    The calendar is spread out only after the document is split into events, as
    plain dates: one absurd date makes it long, but never a long row of events.
    Without ``fill_gaps`` only days with data are in it, however long it is.
    """
    parts = document_parts(users, as_of_year)
    events = parts.select(*KEYS, F.explode(F.expr(events_sql(fill_gaps))).alias("e")).select(*KEYS, "e.*")
    if not fill_gaps:
        return events.drop("last_day")
    days = F.when(F.col("last_day").isNotNull(), F.sequence("day", "last_day")).otherwise(F.array("day"))
    rest = [c for c in events.columns if c not in ("day", "last_day")]
    return events.select(F.explode(days).alias("day"), *rest)


def daily_from_events(events: DataFrame) -> DataFrame:
    """One row per (msg_id, user_pos, day), plus one row with a NULL day per document.

    Day rows carry the daily feature columns and ``in_calendar``; the NULL-day
    row carries ``userid``, ``status``, the quality counts and the message's ``reason``
    and ``value_length``.
    """
    e = F.col
    kind = e("kind")
    v = e("value")
    aggs: list[Column] = [
        F.max(F.when(kind == "d", e("userid"))).alias("userid"),
        F.max(F.when(kind == "d", e("status"))).alias("status"),
        *[F.max(F.when(kind == "d", e(c))).alias(c) for c in ("userid_json", *MESSAGE_FIELDS)],
        *[F.max(F.when(kind == "d", e(c))).alias(c) for c in QUALITY_COUNTS],
        F.max(kind == "c").alias("in_calendar"),
    ]
    for name in STATS_SERIES:
        sv = F.when((kind == "r") & (e("series") == name), v)
        aggs += [F.max(sv).alias(f"{name}_max"), F.min(sv).alias(f"{name}_min"), F.avg(sv).alias(f"{name}_mean")]
    for name in FIRST_SERIES:
        order = F.when((kind == "r") & (e("series") == name) & v.isNotNull(), F.struct("ts", "seq"))
        aggs.append(F.min_by(v, order).alias(name))
    heart = F.min(F.when(kind == "h", F.struct("seq", "bpm_min", "bpm_max", "bpm_mean", "resting", "resting_present")))
    sleep_fields = ["minutes_asleep", "efficiency", *[f"levels_summary_{s}_minutes" for s in SLEEP_MINUTE_STAGES]]
    sleep = F.min(F.when(kind == "s", F.struct("seq", *sleep_fields)))
    aggs += [heart.alias("_h"), sleep.alias("_s")]
    for p in PROFILE_COLUMNS:
        aggs.append(F.max(F.when(kind == "c", e(p))).alias(p))
    daily = events.groupBy(*KEYS, "day").agg(*aggs)
    present = F.coalesce(e("_h.resting_present"), F.lit(False))
    return daily.select(
        *KEYS,
        "day",
        "userid",
        "userid_json",
        "status",
        *MESSAGE_FIELDS,
        *QUALITY_COUNTS,
        "in_calendar",
        *[f"{s}_{a}" for s in STATS_SERIES for a in ("max", "min", "mean")],
        *FIRST_SERIES,
        F.when(e("_h").isNull(), F.lit(None))
        .when(present, e("_h.resting"))
        .otherwise(e("_h.bpm_min"))
        .cast("double")
        .alias("resting_heart_rate"),
        e("_h.bpm_min").alias("heart_rate_bpm_min"),
        e("_h.bpm_max").alias("heart_rate_bpm_max"),
        e("_h.bpm_mean").alias("heart_rate_bpm_mean"),
        *[e(f"_s.{f}").alias(f) for f in sleep_fields],
        *PROFILE_COLUMNS,
    )
