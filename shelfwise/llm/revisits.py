"""Not-modified revisits of a web archive, resolved to the response that they confirm.

A revisit record says that a page had not changed since an earlier capture and
carries no body. It is joined as of its time to the latest earlier full
response of the same canonical URL. Validators must agree, and headers that a
not-modified answer may update replace the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Header fields that a 304 answer carries to update the stored response.
UPDATED = ("cache-control", "content-location", "date", "etag", "expires", "vary")
#: Captures of one URL are ordered within spans of so many seconds first, so that no task orders all of a busy URL.
SPAN = 3600


def canonical_url(url: Column) -> Column:
    """Host in lower case without www and default port, path without last slash, sorted query without tracking fields.

    What has no host, such as ``urn:`` and ``dns:`` names, stays as it is.
    """
    parts = r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)([^?#]*)\??([^#]*)"
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"^www\d*\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(url, parts, 2), "/+$", "")
    fields = F.filter(F.split(F.regexp_extract(url, parts, 3), "&"), lambda x: ~x.rlike(r"^(utm_[a-z]+|gclid|fbclid)=|^$"))
    query = F.array_join(F.array_sort(fields), "&")
    return F.when(url.rlike(parts), F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))).otherwise(url)


def _lower_names(headers: str) -> Column:
    """The headers with names in lower case; of names that differ only in case the last counts."""
    return F.expr(f"aggregate(map_entries({headers}), cast(map() as map<string,string>), (m, e) -> "
                  "map_concat(map_filter(m, (k, v) -> k <> lower(e.key)), map(lower(e.key), e.value)))")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, captured_at, response_id, verdict, headers.

    ``captures`` has record_id, url, captured_at (timestamp), revisit
    (boolean; null counts as a full response) and headers (map, may be null).
    The verdict is ``resolved``, ``changed`` if an entity tag, or without one
    the modification date, contradicts the response found, or ``no response``.
    Only a resolved revisit has headers: the response's, updated. Of responses
    at the same time the one with the largest record_id counts. A revisit
    without URL or time has no response; repeated revisits get a row each.
    """
    rows = captures.select("record_id", "url", "captured_at", F.coalesce("revisit", F.lit(False)).alias("revisit"),
                           canonical_url(F.col("url")).alias("page"), F.unix_micros(F.col("captured_at").cast("timestamp")).alias("time"),
                           _lower_names("headers").alias("headers"))
    rows = rows.withColumn("span", F.floor(F.col("time") / (SPAN * 1_000_000)))
    full = F.when(~F.col("revisit") & F.col("time").isNotNull(), F.struct("record_id", "headers"))
    order = F.when(full.isNotNull(), F.struct("time", "record_id"))
    within = Window.partitionBy("page", "span").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    near = rows.withColumn("near", F.max_by(full, order).over(within)).where("revisit")

    last = (rows.where("not revisit and page is not null and time is not null").groupBy("page", "span")
            .agg(F.max_by(F.struct("record_id", "headers"), F.struct("time", "record_id")).alias("latest")))
    wanted = near.where("near is null and page is not null and time is not null").select("page", "span").distinct()
    earlier = (last.unionByName(wanted.select("page", "span", F.lit(None).cast(last.schema["latest"].dataType).alias("latest")))
               .groupBy("page", "span").agg(F.max_by("latest", F.when(F.col("latest").isNotNull(), 1)).alias("latest"))
               .withColumn("before", F.last("latest", ignorenulls=True).over(
                   Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)))
               .where("before is not null").select("page", "span", "before"))
    found = near.join(earlier, ["page", "span"], "left").withColumn("response", F.coalesce("near", "before"))

    def differs(name: str) -> Column:
        mine, stored = (F.regexp_replace(F.element_at(c, name), "^W/", "") for c in ("headers", "response.headers"))
        return mine != stored

    tagged = F.element_at("headers", "etag").isNotNull() & F.element_at("response.headers", "etag").isNotNull()
    changed = F.coalesce(F.when(tagged, differs("etag")).otherwise(differs("last-modified")), F.lit(False))
    verdict = F.when(F.col("response").isNull(), "no response").when(changed, "changed").otherwise("resolved")
    new = F.map_filter(F.coalesce("headers", F.expr("cast(map() as map<string,string>)")), lambda k, _: k.isin(*UPDATED))
    stored = F.coalesce("response.headers", F.expr("cast(map() as map<string,string>)"))
    merged = F.map_concat(F.map_filter(stored, lambda k, _: ~F.array_contains(F.map_keys(new), k)), new)
    return (found.withColumn("verdict", verdict)
            .select("record_id", "url", "captured_at", F.when(F.col("verdict") != "no response", F.col("response.record_id")).alias("response_id"),
                    "verdict", F.when(F.col("verdict") == "resolved", merged).alias("headers")))
