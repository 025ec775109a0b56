"""The schema for a chat turn's typed parts, and a visitor that renders each part as text or a placeholder."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

# Text parts set ``text``; other parts set ``uri`` and a size: ``width`` and ``height``, ``seconds`` or ``pages``.
PART_TYPE = (
    StructType()
    .add("type", StringType())
    .add("text", StringType())
    .add("uri", StringType())
    .add("width", IntegerType())
    .add("height", IntegerType())
    .add("seconds", DoubleType())
    .add("pages", IntegerType())
)
PARTS_TYPE = ArrayType(PART_TYPE)


def text_parts(text: Column) -> Column:
    """Build the parts array for a text-only turn."""
    null_fields = (lit(None).cast(field.dataType) for field in PART_TYPE.fields[2:])
    return array(struct(lit("text"), text, *null_fields)).cast(PARTS_TYPE)


def escape(text: Column) -> Column:
    """Insert a backslash into every ``<|``, the prefix of all special tokens.

    A ``<`` followed by a backslash is also escaped, which makes the escaping reversible. So is a trailing ``<``,
    which prevents a special token from forming across two parts.
    """
    return regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


@dataclass(frozen=True)
class PartVisitor:
    """Renders each part as its output ``text`` and the ``n_tokens`` that a model expands it to.

    Override a ``visit_`` method to use another model's placeholders or token counts. A null, non-positive or
    non-finite size counts as one patch, audio token or page.
    """

    token_pattern: str = r"[\p{L}\p{M}\p{N}]+|\S"
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type, treating null as text and an unknown type as a one-token attachment."""
        return (
            when(self.is_text(part), self.visit_text(part))
            .when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(_placeholder("attachment", lit(1)))
        )

    def is_text(self, part: Column) -> Column:
        return coalesce(part["type"], lit("text")) == "text"

    def visit_text(self, part: Column) -> Column:
        text = coalesce(part["text"], lit(""))
        return _rendered_part(escape(text), regexp_count(text, lit(self.token_pattern)))

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            _ceil_units(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return _placeholder("image", patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        return _placeholder(
            "audio", _ceil_units(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return _placeholder(
            "document", _ceil_units(part["pages"]) * self.tokens_per_page
        )


def _ceil_units(amount: Column) -> Column:
    return when((amount > 0) & (amount < 2**31), ceil(amount)).otherwise(1)


def _placeholder(name: str, n_tokens: Column) -> Column:
    return _rendered_part(lit(f"<|{name}|>"), n_tokens)


def _rendered_part(text: Column, n_tokens: Column) -> Column:
    return struct(text.alias("text"), n_tokens.cast("bigint").alias("n_tokens"))
