"""Operators over polls, page requests and saved page bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plume.functions import (
    is_json_object,
    request_url,
    sealed_json,
    seals_object,
    utc_second_text,
    whole_number,
)
from plume.operators.records import evaluated_once


def lookback_cutoff(polls: DataFrame) -> DataFrame:
    """Add ``date_from``: the poll's ``as_of`` less ``lookback_minutes``, in UTC,
    truncated to the second, as ``yyyy-MM-ddTHH:mm:ss``.

    It depends only on the poll's own run time, so a rerun asks for the same
    window.
    """
    seconds = F.unix_seconds(F.col("as_of")) - F.col("lookback_minutes").cast("bigint") * 60
    return polls.withColumn("date_from", utc_second_text(seconds))


def page_count(found: Column, page_limit: Column) -> Column:
    """Pages to request for a reported count: ceil(found / limit), at least one.
    A null count, one too large for page numbers, or a limit that is not positive,
    asks for page 1 only."""
    limit = page_limit.cast("bigint")
    pages = F.ceil(F.try_divide(found.cast("bigint"), F.when(limit > 0, limit)))
    return F.greatest(F.lit(1), F.coalesce(pages.try_cast("int"), F.lit(1)))


# Pages generated per chunk, so no single array grows with a poll's count.
PAGE_CHUNK = 10_000


def expand_pages(polls: DataFrame) -> DataFrame:
    """One row per poll and page to request, pages counted from 1.

    Every page is requested, the last partial one included. Pages are made in
    chunks of ``PAGE_CHUNK``: a poll that reports an enormous count yields
    many small arrays instead of one array of all its pages.
    """
    n_pages = page_count(F.col("found"), F.col("page_limit"))
    last_chunk = F.floor((n_pages - 1) / PAGE_CHUNK).cast("int")
    chunks = polls.select("*", F.explode(F.sequence(F.lit(0), last_chunk)).alias("_chunk"))
    first = F.col("_chunk") * PAGE_CHUNK + 1
    last = F.least((F.col("_chunk") + 1) * PAGE_CHUNK, n_pages)
    pages = chunks.select("*", F.explode(F.sequence(first, last)).alias("page"))
    return pages.drop("_chunk")


def build_request_url(pages: DataFrame) -> DataFrame:
    """Add ``url`` to page requests that carry ``base_url``, ``page_limit``,
    ``page``, ``profile`` and ``date_from``."""
    return pages.withColumn(
        "url",
        request_url(F.col("base_url"), F.col("page_limit"), F.col("page"), F.col("profile"), F.col("date_from")),
    )


def parsed_envelope(df: DataFrame, body: str = "body") -> DataFrame:
    """Replace ``body`` by ``_envelope``: the body parsed once, with
    ``is_envelope`` (the body is one JSON object), ``meta`` and ``results``
    (each element as JSON text). Bodies that aren't one object have neither.

    Records are rebuilt from variants, which keep numbers exact. A variant can't
    hold a repeated key; the records of a page with one are taken as text.

    Both steps sit behind generators: Catalyst neither prunes them into one
    parse per field nor copies them into filters it adds later.
    """
    others = [c for c in df.columns if c != body]
    text, sealed = F.col(body), F.col("_sealed")
    parsed = evaluated_once(df, df.columns, sealed_json(text), "_sealed")
    whole = seals_object(sealed, text)
    repeats = ~whole & is_json_object(text)
    meta = F.try_variant_get(sealed, "$[0].meta", "map<string,string>")
    records = F.try_variant_get(sealed, "$[0].results", "array<variant>")
    loose = F.from_json(text, "meta map<string,string>, results array<string>")
    envelope = F.struct(
        (whole | repeats).alias("is_envelope"),
        F.when(whole, as_written(text, meta)).when(repeats, loose["meta"]).alias("meta"),
        F.when(whole, F.transform(records, lambda record: F.coalesce(F.to_json(record), F.lit("null"))))
        .when(repeats, F.transform(loose["results"], lambda record: F.coalesce(record, F.lit("null"))))
        .alias("results"),
    )
    return evaluated_once(parsed, others, envelope, "_envelope")


# A flat object called meta, and within it a name with a number.
_META = r'"meta"[ \t\r\n]*+:[ \t\r\n]*+(\{[^{}]*+\})'
_NAMED_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"[ \t\r\n]*+:[ \t\r\n]*+)(-?[0-9][0-9.eE+-]*+)'


def as_written(body: Column, meta: Column) -> Column:
    """``meta``, the parsed object of that name in ``body``, with numbers spelled as
    in ``body`` (12.50, 1e3). A parser respells them, so they are put in quotes and read
    as text. Where that does not give the same names, ``meta`` stays as parsed."""
    quoted = F.regexp_replace(F.regexp_extract(body, _META, 1), _NAMED_NUMBER, '$1"$2"')
    written = F.from_json(quoted, "map<string,string>")
    same = F.array_sort(F.map_keys(written)) == F.array_sort(F.map_keys(meta))
    return F.when(same, written).otherwise(meta)


def envelope_fields(envelope: Column) -> dict[str, Column]:
    """Columns of a parsed envelope, by name: ``is_envelope``, ``meta``
    (values as text), ``found`` (meta's count as a whole number),
    ``n_results`` and ``results`` (each element as JSON text)."""
    results = envelope.getField("results")
    return {
        "is_envelope": envelope.getField("is_envelope"),
        "meta": envelope.getField("meta"),
        "found": whole_number(envelope.getField("meta").getItem("found")),
        "n_results": F.when(results.isNotNull(), F.size(results)),
        "results": results,
    }


def with_envelope(
    df: DataFrame, body: str = "body", names: tuple[str, ...] = ("meta", "found", "n_results", "results")
) -> DataFrame:
    """Replace ``body`` by the envelope columns ``names``, parsing each body
    once."""
    parsed = parsed_envelope(df, body)
    fields = envelope_fields(F.col("_envelope"))
    others = [c for c in parsed.columns if c != "_envelope"]
    return parsed.select(*others, *[fields[n].alias(n) for n in names])


def parse_envelope(responses: DataFrame, body: str = "body") -> DataFrame:
    """Replace ``body`` by its envelope: ``meta`` (values as text), ``found``
    (meta's count as a whole number), ``n_results`` and ``results``.

    Null, empty, cut-off and non-object bodies give nulls for the missing
    parts; no row is dropped.
    """
    return with_envelope(responses, body)


def explode_results(envelopes: DataFrame, results: str = "results") -> DataFrame:
    """One row per results element with ``pos`` from 0 and ``record``, the
    element as JSON text. Pages without an array give no rows.

    ``envelopes`` holds ``results`` as JSON texts (from :func:`parse_envelope`
    or a staged table) or the parsed ``_envelope`` of :func:`parsed_envelope`.
    """
    if "_envelope" in envelopes.columns:
        others = [c for c in envelopes.columns if c != "_envelope"]
        return envelopes.select(*others, F.posexplode(F.col("_envelope.results")).alias("pos", "record"))
    others = [c for c in envelopes.columns if c not in (results, "meta", "found", "n_results")]
    return envelopes.select(*others, F.posexplode(F.col(results)).alias("pos", "record"))
