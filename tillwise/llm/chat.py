r"""Format conversations as training text with a loss mask, and parse that text back into turns.

A turn is ``<|im_start|>role\ncontent<|im_end|>\n``. The content is the turn's parts in order: text with its
control tokens escaped, and a numbered placeholder such as ``<|image_1|>`` for each attachment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import total
from tillwise.llm.chat_parts import PartVisitor, content_part, escape, piece, unescape

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_SEGMENT = 1024


def to_text_messages(df: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to messages with a single text part."""
    parts = F.array(content_part("text", text=F.col("text")))
    return df.select("conv_id", "turn", "role", parts.alias("parts"))


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format ``messages`` (``conv_id``, ``turn``, ``role``, ``parts``) in one shuffle.

    Returns one row per ``conv_id`` and ``segment``, a range of ``turns_per_segment`` turn numbers. A typical
    conversation fits in one segment; a very long one is split across tasks into consecutive segments. Each
    row has the ``formatted`` text, the ``loss_spans`` covering the text parts of ``loss_roles``, the
    ``attachments`` in placeholder order, and the ``attachment_tokens`` they expand to. A span has a
    zero-based ``start`` and a ``length`` in code points, plus their equivalents in UTF-8 bytes.

    Turns are sorted by number with nulls last, breaking ties by role and then content. Duplicate rows are
    kept as separate turns. Null roles, texts and part lists are treated as empty, and text is never
    truncated. Rows with a null ``conv_id`` form one conversation. Empty input produces an empty result.
    """
    keys = ["conv_id", "segment"]
    turns = messages.select(
        "conv_id",
        F.expr(f"turn div {turns_per_segment:d}").alias("segment"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("parts", F.array()).alias("parts"),
    )
    turn_window = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_last("turn"), "role", "parts"
    )
    pieces = turns.withColumn("position", F.row_number().over(turn_window)).select(
        *keys,
        "turn",
        "role",
        "position",
        F.posexplode(_build_turn_pieces(visitor)).alias("place", "piece"),
    )
    pieces_with_spans = _with_spans(
        pieces.select(*keys, "turn", "role", "position", "place", "piece.*"), keys
    )

    def collect_sorted(entry: Column, condition: Column | bool = True) -> Column:
        return F.sort_array(F.collect_list(F.when(F.lit(condition), entry)))

    span, start = F.col("span"), F.col("span.start")
    is_loss_span = (
        F.col("role").isin(list(loss_roles))
        & (F.col("type") == "text")
        & (span["length"] > 0)
    )
    attachment = F.struct("number", "type", "uri", "tokens", "turn", start)
    return pieces_with_spans.groupBy(*keys).agg(
        F.array_join(collect_sorted(F.struct(start, "text"))["text"], "").alias(
            "formatted"
        ),
        collect_sorted(span, is_loss_span).alias("loss_spans"),
        collect_sorted(attachment, F.isnotnull("tokens")).alias("attachments"),
        total("tokens").alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into each turn's ``role`` and unescaped ``text``, preserving placeholders."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = F.split(F.substring_index(turn, TURN_END, 1), "\n", 2)
        return F.struct(
            unescape(role_and_text[0]).alias("role"),
            unescape(role_and_text[1]).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def concat_spans(encoded: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = span["start_byte"].cast("int") + 1
            length = span["bytes"].cast("int")
            return encoded.substr(start, length).cast("string")

        return F.array_join(F.transform(loss_spans, extract_span), "")

    # Bytes allow random access. Binding them to a lambda variable evaluates the cast once for all spans.
    return unescape(F.transform(F.array(formatted.cast("binary")), concat_spans)[0])


def _build_turn_pieces(visitor: PartVisitor) -> Column:
    header = F.concat(
        F.lit(TURN_START), escape(F.col("role"), line_ends=True), F.lit("\n")
    )
    content = F.transform("parts", visitor.visit)
    return F.concat(
        F.array(piece("marker", header)),
        content,
        F.array(piece("marker", F.lit(TURN_END))),
    )


def _with_spans(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Number the attachments, set their ``text`` to a placeholder, and add each piece's ``span``."""
    piece_window = Window.partitionBy(*keys).orderBy("position", "place")
    cumulative_window = piece_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = pieces.withColumn("number", F.count("tokens").over(cumulative_window))
    rendered = numbered.withColumn(
        "text", F.coalesce("text", F.format_string("<|%s_%d|>", "type", "number"))
    )
    char_length = F.length("text")
    byte_length = F.octet_length("text")
    span = F.struct(
        (F.sum(char_length).over(cumulative_window) - char_length).alias("start"),
        char_length.alias("length"),
        (F.sum(byte_length).over(cumulative_window) - byte_length).alias("start_byte"),
        byte_length.alias("bytes"),
    )
    return rendered.withColumn("span", span)
