"""Value transforms: log price, article id text and the rendered prediction list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_price(price: Column) -> Column:
    """Natural log of the price; null for a price of 0 or below, which has no log."""
    return F.when(price > 0, F.ln(price))


def article_text(article_id: Column) -> Column:
    """The article id as ten digits with leading zeros, as catalogue ids are written."""
    return F.format_string("%010d", article_id)


def render_ids(ids: Column) -> Column:
    """An array of article ids as space-separated ten-digit text."""
    return F.array_join(F.transform(ids, lambda x: F.format_string("%010d", x)), " ")
