"""Typed content parts of chat messages, and a visitor that renders each as text or a placeholder.

Everything here builds Spark expressions: the visitor runs once when the query plan is built, not per row.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

# Escape sequence prefix. It is very rare in real text, and using it leaves backslashes unchanged.
ESCAPE = "\N{SYMBOL FOR ESCAPE}"


def content_part(part_type: str, **fields: object) -> Column:
    """Build a ``text``, ``image``, ``audio`` or ``document`` part struct. Omitted fields are null."""
    if unknown_fields := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"a content part has no field {min(unknown_fields)}")
    values = {"type": part_type, **fields}
    return F.struct(
        *[
            F.lit(values.get(name)).cast(data_type).alias(name)
            for name, data_type in PART_FIELDS.items()
        ]
    )


def escape(text: Column, line_ends: bool = False) -> Column:
    """Escape the ``<|`` that starts every control token, and also newlines if ``line_ends`` is set.

    A trailing ``<`` is escaped too, since the next part may begin with ``|``.
    """
    prefix_escaped = F.replace(
        F.coalesce(text, F.lit("")), F.lit(ESCAPE), F.lit(f"{ESCAPE}e")
    )
    escaped = F.regexp_replace(prefix_escaped, r"<(?=\||\z)", f"{ESCAPE}l")
    return (
        F.replace(escaped, F.lit("\n"), F.lit(f"{ESCAPE}n")) if line_ends else escaped
    )


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`. Also works on a concatenation of escaped strings."""
    for code, character in (("n", "\n"), ("l", "<"), ("e", ESCAPE)):
        text = F.replace(text, F.lit(ESCAPE + code), F.lit(character))
    return text


def piece(
    piece_type: str,
    text: Column | None = None,
    uri: Column | None = None,
    tokens: object = None,
) -> Column:
    """Build a rendered part: literal ``text``, or an attachment's ``uri`` and the ``tokens`` it expands to."""
    return F.struct(
        F.lit(piece_type).alias("type"),
        F.lit(text).cast("string").alias("text"),
        F.lit(uri).cast("string").alias("uri"),
        F.lit(tokens).cast("long").alias("tokens"),
    )


@dataclass(frozen=True)
class PartVisitor:
    """Renders content parts by type. Override a ``visit_`` method for a model that expands them differently.

    An attachment counts as at least one unit, even if its size is null or not positive.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Render a part as a :func:`piece`. Treat a null part or type as text, and unknown types as documents."""
        part_type = F.coalesce(part["type"], F.lit("text"))
        return (
            F.when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .otherwise(self.visit_document(part))
        )

    def visit_text(self, part: Column) -> Column:
        return piece("text", escape(part["text"]))

    def visit_image(self, part: Column) -> Column:
        patch_count = _attachment_units(
            part["width"] / self.patch_pixels
        ) * _attachment_units(part["height"] / self.patch_pixels)
        return piece("image", uri=part["uri"], tokens=patch_count)

    def visit_audio(self, part: Column) -> Column:
        return piece(
            "audio",
            uri=part["uri"],
            tokens=_attachment_units(part["seconds"] * self.audio_tokens_per_second),
        )

    def visit_document(self, part: Column) -> Column:
        return piece(
            "document",
            uri=part["uri"],
            tokens=_attachment_units(part["pages"]) * self.tokens_per_page,
        )


def _attachment_units(size: Column) -> Column:
    return F.greatest(F.ceil(size), F.lit(1))
