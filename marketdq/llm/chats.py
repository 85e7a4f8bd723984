"""Chat conversations as training text that reads back exactly, whatever the messages contain.

A turn is written as `<|im_start|>role`, a line break, its text and `<|im_end|>`, with a line break
between turns. Only these two control strings mark turns, so a parser that splits at them and nothing
else recovers every turn, unless a message holds a control string itself. Such messages are escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
_TURN = "struct<role:string,text:string>"


def escaped(text: Column) -> Column:
    """The text with one backslash more in everything that looks like a control string, escaped or not."""
    return F.regexp_replace(text, r"<(\\*)\|im_", r"<\\$1|im_")


def unescaped(text: Column) -> Column:
    """The text with one backslash less in each escaped control string."""
    return F.regexp_replace(text, r"<\\(\\*)\|im_", r"<$1|im_")


def escaped_role(role: Column) -> Column:
    """A role ends at its line break, so line breaks in it are written out, and backslashes too."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def unescaped_role(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def parsed(formatted: Column) -> Column:
    """The turns of formatted text, as an array of role and text still escaped.

    The parser splits at the control strings. What stands between a start and the next control
    string is a turn.
    """
    pieces = F.split(formatted, r"<\|im_(?:start|end)\|>")
    turns = F.filter(pieces, lambda _, i: i % 2 == 1)
    role = lambda piece: F.substring_index(piece, "\n", 1)
    return F.transform(turns, lambda p: F.struct(role(p).alias("role"), F.substr(p, F.length(role(p)) + 2).alias("text")))


def read_turns(formatted: Column) -> Column:
    """The original turns of formatted text, as an array of role and text."""
    return F.transform(parsed(formatted), lambda t: F.struct(unescaped_role(t["role"]).alias("role"),
                                                             unescaped(t["text"]).alias("text")))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Write each conversation as one training text with its loss mask.

    `conversations` has conv_id, turn, role and text; other columns are ignored. Turns are put in
    order of turn, NULL first, then role and text; repeated rows are repeated turns. A NULL role or
    text is empty. Rows with a NULL conv_id form one conversation. Returns conv_id, formatted and
    segments. The segments cover the formatted text from its start: length in characters, and trained, which is set for
    what assistants say. A conversation becomes one value, so it has to fit one.

    Each turn is first written as it is and parsed again. Where the parser does not give back exactly
    that turn, its content conflicts with the template and is escaped. One escape is always enough:
    it leaves no control string, and taking one backslash away restores the content. The finished
    text is parsed once more, and a conversation that differs from its source fails the run.
    """
    turn = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    write = lambda role, text: F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))
    source = F.array(F.struct("role", "text")).cast(f"array<{_TURN}>")
    same = read_turns(write(F.col("role"), F.col("text"))) == source
    turn = (turn.withColumn("same", same)
            .withColumn("head", F.concat(F.lit(START), F.when(F.col("same"), F.col("role")).otherwise(escaped_role(F.col("role"))), F.lit("\n")))
            .withColumn("body", F.when(F.col("same"), F.col("text")).otherwise(escaped(F.col("text")))))
    whole = (turn.groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "head", "body"))).alias("turns"))
             .withColumn("formatted", F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "\n")))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = F.when(read_turns(F.col("formatted")) == source, F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("Formatted text does not read back: conversation "), F.coalesce(F.col("conv_id").cast("string"), F.lit("NULL")))))
    segment = lambda length, trained: F.struct(length.cast("long").alias("length"), trained.alias("trained"))
    between = lambda i: F.when(i > 0, F.lit(len(END) + 1)).otherwise(F.lit(0))
    segments = F.flatten(F.transform("turns", lambda t, i: F.array(
        segment(F.length(t["head"]) + between(i), F.lit(False)),
        segment(F.length(t["body"]), t["role"] == TRAINED_ROLE))))
    return whole.select("conv_id", checked.alias("formatted"), segments.alias("segments"))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Prove by digests what formatted conversations hold, read back from the text alone.

    Takes the result of `format_chats`. Per conversation: n_turns; turns_sha256 over role, line break, text and line break of
    each turn; loss_chars and loss_sha256 over what the loss mask covers, unescaped; formatted_chars.
    """
    text = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    # Segments come in pairs, the second being the turn's text.
    trained = F.transform(F.filter("segments", lambda _, i: i % 2 == 1), lambda s: s["trained"])
    loss = F.array_join(F.zip_with("read", trained, lambda t, on: F.when(on, t["text"]).otherwise(F.lit(""))), "")
    return (formatted.withColumn("read", read_turns(F.col("formatted"))).withColumn("loss", loss)
            .select("conv_id", F.size("read").cast("long").alias("n_turns"),
                    F.sha2(text.cast("binary"), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
