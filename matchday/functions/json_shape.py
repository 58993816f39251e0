"""Validation of landed bodies.

A reply is usable when its status is 200 and its body is JSON of the feed's
shape.  The body is parsed once into a variant; the shape checks look at the
top level or at one field of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parsed(body: Column | str = "body") -> Column:
    """The body as a variant, null when it is null or not JSON."""
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def is_array(variant: Column) -> Column:
    """True when the variant is a JSON array (never null)."""
    return F.coalesce(F.schema_of_variant(variant).startswith("ARRAY"), F.lit(False))


def is_object(variant: Column) -> Column:
    """True when the variant is a JSON object (never null)."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def field(variant: Column, name: str) -> Column:
    """A top-level field of a JSON object, as a variant."""
    return F.try_variant_get(variant, f"$.{name}", "variant")


def has_array_field(variant: Column, name: str) -> Column:
    return is_array(field(variant, name))


def shape_ok(feed: str, variant: Column) -> Column:
    """Whether a parsed body has the shape of the feed's replies."""
    if feed == "bootstrap":
        return has_array_field(variant, "elements") & has_array_field(variant, "teams")
    if feed == "live":
        return has_array_field(variant, "elements")
    if feed == "fixtures":
        return is_array(variant)
    if feed == "picks":
        return is_object(variant)
    raise ValueError(f"unknown feed {feed!r}")


def _shape_ok_once(feed: str, body: Column) -> Column:
    """True when the body is JSON of the feed's shape, parsing it at most once."""
    if feed == "picks":
        return body.rlike(r"^\s*\{") & parsed(body).isNotNull()
    if feed == "fixtures":
        return body.rlike(r"^\s*\[") & parsed(body).isNotNull()
    if feed == "live":
        return F.try_variant_get(parsed(body), "$.elements", "array<variant>").isNotNull()
    if feed == "bootstrap":
        both = F.try_variant_get(parsed(body), "$",
                                 "struct<elements: array<variant>, teams: array<variant>>")
        # One reference to the parsed body: the lambda reads both fields.
        return F.coalesce(F.transform(F.array(both), lambda b: b.elements.isNotNull()
                                      & b.teams.isNotNull())[0], F.lit(False))
    raise ValueError(f"unknown feed {feed!r}")


def with_reason(responses: DataFrame, feed: str) -> DataFrame:
    """Add ``reason`` (null when usable) and ``usable`` to one feed's replies.

    The reason is the first problem found: ``status`` (not 200),
    ``not_json`` (null or not valid JSON) or ``shape`` (JSON of the wrong
    shape).  A usable reply is parsed once; the parse is repeated only to
    tell ``not_json`` from ``shape`` for rejected replies.  For objects and
    arrays the top-level kind of valid JSON is its first non-blank
    character, so those feeds need no schema walk.
    """
    body = F.col("body")
    status_bad = F.coalesce(F.col("status") != 200, F.lit(True))
    reason = (F.when(status_bad, F.lit("status"))
              .when(F.coalesce(_shape_ok_once(feed, body), F.lit(False)), F.lit(None).cast("string"))
              .when(parsed(body).isNull(), F.lit("not_json"))
              .otherwise(F.lit("shape")))
    return (responses.withColumn("reason", reason)
            .withColumn("usable", F.col("reason").isNull()))
