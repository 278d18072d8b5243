"""Rating waterfall, supplying agency and letter grade as column expressions."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

from tranchebook.config import AGENCY_ORDER, NOT_RATED, RATING_SCALE


def fill_not_rated(c: Column) -> Column:
    return F.coalesce(c, F.lit(NOT_RATED))


def reporting_rating(*ratings: Column) -> Column:
    """First rating that is not exactly 'NR', in agency priority; else 'NR'.

    Callers pass ratings whose nulls were already filled with 'NR'; a null is
    treated the same way anyway.
    """
    return F.coalesce(*[F.nullif(fill_not_rated(r), F.lit(NOT_RATED)) for r in ratings],
                      F.lit(NOT_RATED))


def supplying_agency(*ratings: Column, agencies=None) -> Column:
    """Name of the agency whose rating :func:`reporting_rating` picked."""
    names = agencies or [name for _, name in AGENCY_ORDER][: len(ratings)]
    expr = None
    for r, name in zip(ratings, names):
        cond = fill_not_rated(r) != F.lit(NOT_RATED)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(NOT_RATED))


def grade_map(scale=RATING_SCALE) -> Column:
    """Map literal from rating token to letter grade (built as one SQL literal)."""
    pairs = [(token, grade) for grade, tokens in scale for token in tokens]
    quoted = ", ".join("'" + x.replace("\\", "\\\\").replace("'", "\\'") + "'"
                       for x in itertools.chain.from_iterable(pairs))
    return F.expr(f"map({quoted})")


def tranche_grade(rating: Column, scale=RATING_SCALE) -> Column:
    """Letter grade of a rating token: exact match, default 'NR'."""
    return F.coalesce(F.try_element_at(grade_map(scale), rating), F.lit(NOT_RATED))


def in_scale(rating: Column, scale=RATING_SCALE) -> Column:
    """Whether a token has a letter grade; tokens that only mean "not rated" have none."""
    tokens = [t for grade, tokens in scale if grade != NOT_RATED for t in tokens]
    return rating.isin(*tokens)
