"""Format conversations for training, with the text that the loss covers marked.

A declarative template says how each role's turn begins and ends, whether the
loss covers its text, and which role may follow which. The order of turns is
checked as a walk over those states. Everything is a native Spark expression.

Control strings inside a text are escaped so that no text can end its own turn:
`<|` gets a backslash in the middle, one more than it had. `unescape` takes it
out again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Template:
    """Turn marks, the roles whose text is learnt, and the allowed steps from role to role."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learnt: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role stands on a line of its own, so its line ends are written as %0A."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per conversation: conv_id, segments of (text, loss), and valid.

    turns has conv_id, turn, role and text. A null role or text counts as
    empty. Repeated turns are all kept, those with equal numbers ordered by role
    and text. A conversation whose roles come in an order that the template
    doesn't allow is formatted all the same, with valid false.
    """
    template = template or Template()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn"), role.alias("role"), text.alias("text"))
    steps = F.array(*[F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after])
    order = Window.partitionBy("conv_id").orderBy("turn", role, text)
    allowed = F.array_contains(steps, F.concat(F.lag(role, 1, START).over(order), F.lit("\n"), role))
    checked = turns.select("conv_id", turn.alias("turn"), allowed.alias("allowed"))
    grouped = checked.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"), F.min("allowed").alias("valid"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def turn_segments(t: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(template.begin), _escape_role(t.role), F.lit("\n")), F.lit(False)),
            segment(escape(t.text), t.role.isin(*template.learnt)),
            segment(F.lit(template.end + "\n"), F.lit(False)),
        )

    return grouped.select("conv_id", F.flatten(F.transform("turns", turn_segments)).alias("segments"), "valid")


def formatted_text(segments: str | Column = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(formatted: str | Column, template: Template | None = None) -> Column:
    """The (role, text) pairs of a formatted conversation, unescaped."""
    template = template or Template()
    parts = F.split(formatted, r"\Q" + template.begin + r"\E")

    def turn(part: Column) -> Column:
        end = F.length(part) - len(template.end) - 1
        line = F.instr(part, "\n")
        text = F.substring(part, line + 1, end - line)
        return F.struct(_unescape_role(F.substring(part, F.lit(1), line - 1)).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def learnt_text(segments: str | Column = "segments") -> Column:
    """All text that the loss covers, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then describe each from its formatted form alone."""
    formatted = format_conversations(turns).withColumn("formatted", formatted_text())
    read = formatted.withColumn("turns", read_turns("formatted")).withColumn("learnt", learnt_text())
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
