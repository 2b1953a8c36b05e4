"""Audit feeds and exports: PSP call log, access traces, latency sketches, manifests.

Raw PSP records are parsed into Spark's VARIANT type, which keeps every JSON
value exactly, so request and response documents are stored as the JSON text of
what was sent (a JSON null stays the text ``null``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paycurrent.settings import CODE_BAD_PARAMS, TRACE_LOG_NAME

PSP_KEYS = ("ticket_number", "method", "tlapse", "req", "rsp_code", "rsp", "level")

# Relative rank accuracy of the latency sketches: 1 / 10000 of the group size.
SKETCH_ACCURACY = 10000


def _vget(v: Column, key: str, typ: str = "string") -> Column:
    return F.try_variant_get(v, f"$.{key}", typ)


def _json_value(v: Column, key: str) -> Column:
    """JSON text of one value of a variant object; a JSON null gives the text null."""
    return F.coalesce(F.to_json(F.variant_get(v, f"$.{key}", "variant")), F.lit("null"))


def parse_psp_calls(psp_calls: DataFrame) -> DataFrame:
    """One candidate per record (copies collapse) with its parsed fields and validity."""
    r = psp_calls.dropDuplicates(["record_id"])
    v = F.try_parse_json("body")
    keys = F.json_object_keys("body")
    exact = F.array_sort(F.array_distinct(keys)) == F.array(*[F.lit(k) for k in sorted(PSP_KEYS)])
    r = r.withColumn("_v", v).withColumn("_keys", keys)
    tl_text = _vget(F.col("_v"), "tlapse")
    tl = tl_text.try_cast("decimal(38,12)")
    valid = F.coalesce(F.col("_keys").isNotNull() & exact & tl.isNotNull(), F.lit(False))
    return r.select(
        "record_id", "received_at", "body",
        valid.alias("valid"),
        F.lit(1).alias("psp_id"),
        _vget(F.col("_v"), "ticket_number").alias("trans_ticket_number"),
        _vget(F.col("_v"), "method").alias("method"),
        tl.cast("double").alias("tlapse"),
        _vget(F.col("_v"), "level").alias("level"),
        _json_value(F.col("_v"), "req").alias("req"),
        _vget(F.col("_v"), "rsp_code").alias("rsp_code"),
        _json_value(F.col("_v"), "rsp").alias("rsp"),
    )


PSP_LOG_COLUMNS = ["record_id", "psp_id", "trans_ticket_number", "method", "tlapse", "level", "req", "rsp_code", "rsp"]


def psp_log_ingest(psp_calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(log_rows, rejected)``: valid records in PSP-log layout, and the rest with code 100."""
    p = parse_psp_calls(psp_calls)
    good = p.filter(F.col("valid")).select(*PSP_LOG_COLUMNS)
    bad = p.filter(~F.col("valid")).select(
        "record_id", "received_at", "body", F.lit(CODE_BAD_PARAMS).alias("code")
    )
    return good, bad


STATIC_PREFIXES = ("/static", "/admin/static")


def request_trace_records(access_log: DataFrame, redact: tuple[str, ...] = ()) -> DataFrame:
    """Trace records of the service's access records (static paths skipped, secrets removed)."""
    a = access_log.filter(
        (F.col("path") != "/favicon.ico")
        & ~F.col("path").startswith(STATIC_PREFIXES[0])
        & ~F.col("path").startswith(STATIC_PREFIXES[1])
    )
    st = F.col("status")
    level = (
        F.when(st == 200, F.lit("INFO"))
        .when(st.isin(400, 401, 404, 405), F.lit("WARNING"))
        .otherwise(F.lit("ERROR"))
    )
    hdr_req = F.try_element_at("headers", F.lit("X-Request-Id"))
    req_id = F.coalesce(
        hdr_req,
        F.when(F.col("request_id") != "", F.col("request_id")),
        F.concat(F.lit("gen-"), F.col("record_id").cast("string")),
    )
    ip = F.coalesce(F.try_element_at("headers", F.lit("X-Forwarded-For")), F.col("remote_addr"))
    micros = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at"))
    params = F.col("json_params")
    if redact:
        drop = F.array(*[F.lit(k) for k in redact])
        params = F.map_filter(params, lambda k, v: ~F.array_contains(drop, k))
    return a.select(
        "record_id",
        F.lit(TRACE_LOG_NAME).alias("log_name"),
        level.alias("level"),
        F.coalesce("correlation_id", F.lit("guest")).alias("correlation_id"),
        req_id.alias("request_id"),
        "method",
        F.col("endpoint").alias("function"),
        "path",
        ip.alias("ip"),
        F.substring_index("host", ":", 1).alias("host"),
        "user_agent",
        F.map_filter("headers", lambda k, v: k != "Authorization").alias("headers"),
        "uri_params",
        params.alias("json_params"),
        F.round(micros / F.lit(1_000_000.0), 6).alias("tlapse"),
        "status", "code", "message", "content_length", "referrer",
        F.col("ended_at").alias("created_at"),
    )


def _quantiles(col: str) -> list[Column]:
    q = F.percentile_approx(F.col(col), [0.5, 0.95, 0.99], SKETCH_ACCURACY)
    return [q[0].alias("p50"), q[1].alias("p95"), q[2].alias("p99")]


def psp_latency_quantiles(psp_log: DataFrame) -> DataFrame:
    """Latency count, mean, sketch percentiles and maximum per (method, response code)."""
    g = psp_log.groupBy("method", "rsp_code").agg(
        F.count(F.lit(1)).alias("n"), F.avg("tlapse").alias("mean_tlapse"),
        F.percentile_approx("tlapse", [0.5, 0.95, 0.99], SKETCH_ACCURACY).alias("_q"),
        F.max("tlapse").alias("max_tlapse"),
    )
    return g.select(
        "method", "rsp_code", "n", "mean_tlapse", F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"), "max_tlapse",
    )


def request_latency_quantiles(traces: DataFrame) -> DataFrame:
    """Duration percentiles and business-error counts per (endpoint, level)."""
    g = traces.groupBy("function", "level").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("status") == 200) & (F.col("code") != 200)).cast("bigint").alias("business_errors"),
        F.percentile_approx("tlapse", [0.5, 0.95, 0.99], SKETCH_ACCURACY).alias("_q"),
        F.max("tlapse").alias("max_tlapse"),
    )
    return g.select(
        "function", "level", "n", "business_errors", F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"), "max_tlapse",
    )


def content_manifest(objects: DataFrame, ignore_prefixes=("/src1",)) -> DataFrame:
    """``(path, md5)`` of each object ``(path, content)`` outside the ignored directory prefixes.

    A prefix is matched as raw text against the object's directory, so ``/src1``
    also hides ``/src10``.
    """
    directory = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    kept = objects
    for p in ignore_prefixes:
        kept = kept.filter(~directory.startswith(p))
    return kept.select("path", F.md5("content").alias("md5"))


def snapshot_diff(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Per path in either manifest: OK, FAILED (hash changed), NEW FILE or DELETED."""
    p = previous.select("path", F.col("md5").alias("previous_md5"))
    c = current.select("path", F.col("md5").alias("current_md5"))
    j = p.join(c, "path", "full_outer")
    status = (
        F.when(F.col("previous_md5").isNull(), F.lit("NEW FILE"))
        .when(F.col("current_md5").isNull(), F.lit("DELETED"))
        .when(F.col("previous_md5") == F.col("current_md5"), F.lit("OK"))
        .otherwise(F.lit("FAILED"))
    )
    return j.select("path", status.alias("status"), "previous_md5", "current_md5")


def iso_text(c: Column) -> Column:
    """ISO-8601 text of a timestamp, with the microsecond fraction only when non-zero."""
    text = F.replace(c.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)


def json_lines(df: DataFrame, key: str) -> DataFrame:
    """``(key, json)`` per row: all columns as one JSON object with explicit nulls.

    Top-level timestamps become ISO text; decimals stay JSON numbers.
    """
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            cols.append(iso_text(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    body = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return df.select(F.col(key), body.alias("json"))
