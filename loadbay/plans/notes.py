"""Packing notes: a short summary of each order's contents for the courier's notes field."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnull,
    length,
    lit,
    min_by,
    nullif,
    row_number,
    substring,
    when,
)

from loadbay.functions.products import (
    NAME_REPLACEMENTS,
    WEIGHED_PRODUCTS,
    case_weight,
    clean_product_name,
    weight_token,
)
from loadbay.layouts import ORDER_KEY
from loadbay.operators.sizing import hint_shuffle_join
from loadbay.operators.sliced_window import SlicedWindow
from loadbay.plans.orders import (
    filter_order_lines,
    filter_picked_lines,
    get_weighed_lines,
)

_PRODUCT_KEY = [*ORDER_KEY, "product"]
_MIN_TOKEN_LENGTH = len("0.0kg,")
_MIN_LINE_LENGTH = len("1bax.x  - ")


@dataclass(frozen=True)
class NoteStyle:
    """Note formatting options: name replacements, products that list case weights, and maximum length."""

    replacements: Sequence[tuple[str, str]] = NAME_REPLACEMENTS
    weighed_products: Sequence[str] = WEIGHED_PRODUCTS
    max_length: int = 511


DEFAULT_STYLE = NoteStyle()


def build_case_weight_lists(
    lines: DataFrame,
    weighed_products: Sequence[str] = WEIGHED_PRODUCTS,
    max_length: int | None = None,
) -> DataFrame:
    """Build ``weights`` per order and weighed product, with one token per line, e.g. ``(3.9kg,3.88kg,)``.

    If ``max_length`` is set, tokens guaranteed to start beyond that many characters are omitted.
    """
    tokens = _get_weight_tokens(lines, weighed_products)
    if max_length is not None:
        tokens = _limit_per_group(
            tokens, _PRODUCT_KEY, ["line_seq"], max_length // _MIN_TOKEN_LENGTH + 1
        )
    return tokens.groupBy(*_PRODUCT_KEY).agg(
        _parenthesise(_concat_ordered("token", "line_seq")).alias("weights")
    )


def note_lines(lines: DataFrame, style: NoteStyle = DEFAULT_STYLE) -> DataFrame:
    """Build one ``note_line`` per order and product, e.g. ``2bax.x 8 terina CERB(4.1kg,) - ``.

    The note line is null if the product has no quantity or its first line has no product name.
    """
    weights = _parenthesise(nullif(_concat_ordered("token", "line_seq"), lit("")))
    products = _with_note_line(
        _aggregate_products(lines, style, weights.alias("weights")), style
    )
    return products.selectExpr(
        *ORDER_KEY, "product AS sku", "qty", "product_name", "note_line"
    )


def build_note_texts(note_lines_df: DataFrame) -> DataFrame:
    """Concatenate each order's note lines into ``text``, sorted by product; null if all of them are null."""
    return note_lines_df.groupBy(*ORDER_KEY).agg(
        nullif(_concat_ordered("note_line", "sku"), lit("")).alias("text")
    )


def packing_notes(
    lines: DataFrame, style: NoteStyle = DEFAULT_STYLE, in_place: bool = False
) -> DataFrame:
    """Build one ``note`` per order: its note lines sorted by product, parenthesised and then truncated.

    A truncated note loses its closing parenthesis. Tokens and lines guaranteed to fall beyond ``style.max_length``
    are dropped before the shuffle, so even the largest order's note is built from a few dozen rows.
    """
    texts = build_note_texts(
        note_lines(lines, style)
        if in_place
        else _build_leading_note_lines(lines, style)
    )
    return texts.select(
        *ORDER_KEY,
        substring(_parenthesise(col("text")), 1, style.max_length).alias("note"),
    )


def find_truncated_notes(
    lines: DataFrame, style: NoteStyle = DEFAULT_STYLE
) -> DataFrame:
    """Find orders whose note exceeds the maximum length, and count the products and cases lost to truncation.

    Only lengths are summed; the full note is never materialised.
    """
    products = _aggregate_products(
        lines, style, F.sum(length("token")).alias("token_length")
    )
    line_lengths = (
        _with_note_line(
            products.withColumn("weights", expr("nvl2(token_length, '()', NULL)")),
            style,
        )
        .filter("qty IS NOT NULL AND product_name IS NOT NULL")
        .selectExpr(
            *_PRODUCT_KEY,
            "qty",
            "length(note_line) + coalesce(token_length, 0) AS length",
        )
    )
    flagged_lines = (
        SlicedWindow.over(
            line_lengths, ORDER_KEY, ["product"], sized_by=filter_picked_lines(lines)
        )
        .sum_before("length_before", "length")
        .rows.withColumn(
            "is_cut", expr(f"1 + length_before + length > {style.max_length}")
        )
    )
    return (
        flagged_lines.groupBy(*ORDER_KEY)
        .agg(
            expr("sum(length) + 2 AS full_length"),
            expr("count(*) AS n_note_lines"),
            expr("count_if(is_cut) AS n_cut"),
            expr("sum(if(is_cut, qty, 0)) AS cut_cases"),
            expr("min(if(is_cut, product, NULL)) AS first_cut_sku"),
        )
        .filter(f"full_length > {style.max_length}")
    )


def _build_leading_note_lines(lines: DataFrame, style: NoteStyle) -> DataFrame:
    weights = build_case_weight_lists(lines, style.weighed_products, style.max_length)
    df = _with_note_line(
        _aggregate_products(lines, style).join(
            hint_shuffle_join(weights), _PRODUCT_KEY, "left"
        ),
        style,
    )
    leading = _limit_per_group(
        df,
        ORDER_KEY,
        [isnull("note_line"), "product"],
        style.max_length // _MIN_LINE_LENGTH + 1,
    )
    return leading.withColumnRenamed("product", "sku")


def _get_weight_tokens(lines: DataFrame, weighed_products: Sequence[str]) -> DataFrame:
    return get_weighed_lines(filter_order_lines(lines), weighed_products).filter(
        "case_kg IS NOT NULL"
    )


def _aggregate_products(
    lines: DataFrame, style: NoteStyle, *token_aggs: Column
) -> DataFrame:
    """Aggregate per order and product: total ``qty``, first ``product_name`` and ``token_aggs`` over ``token``."""
    is_weighed = (
        col("product").isin(list(style.weighed_products))
        & case_weight("sku").isNotNull()
    )
    return (
        filter_picked_lines(lines)
        .withColumn("token", when(is_weighed, weight_token("sku")))
        .groupBy(*_PRODUCT_KEY)
        .agg(
            F.sum("qty").alias("qty"),
            min_by("product_name", "line_seq").alias("product_name"),
            *token_aggs,
        )
    )


def _with_note_line(products: DataFrame, style: NoteStyle) -> DataFrame:
    note_line = concat(
        expr("string(qty) || 'bax.x '"),
        clean_product_name("product_name", style.replacements),
        expr("coalesce(weights, '') || ' - '"),
    )
    return products.withColumn("note_line", note_line)


def _limit_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep the first ``limit`` rows per group. Spark applies the limit in each task before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(f"_rank <= {limit}").drop("_rank")


def _concat_ordered(text_col: str, sort_col: str) -> Column:
    """Concatenate a group's ``text_col`` values, sorted by ``sort_col``. Null values are not collected."""
    collect_expr = (
        f"collect_list(nvl2({text_col}, struct({sort_col}, {text_col}), NULL))"
    )
    return expr(f"array_join(sort_array({collect_expr}).{text_col}, '')")


def _parenthesise(text: Column) -> Column:
    return concat(lit("("), text, lit(")"))
