"""Chat formatting from every participant's perspective.

A dialogue of several people is rendered once for each of them: that speaker is
the assistant, all others are named users, and only the assistant's words count
for the loss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import saved
from tideline.operators.ranking import with_rank

# Turns rendered together. A longer dialogue goes on in the next part.
PART_TURNS = 256

# Speakers who set the scene and don't take part.
NARRATORS = ("system",)

TURN = "<|im_start|>{who}\n{text}<|im_end|>\n"

# The marks of a turn in what people say, after any number of backslashes.
MARK = re.compile(r"<(\\*)\|(im_start|im_end)\|>")

RENDERED = "text STRING, trained ARRAY<STRUCT<start: INT, end: INT>>"


def escaped(text: str) -> str:
    """`text` with one more backslash in each mark, so that no one's words can end or begin a turn."""
    return MARK.sub(r"<\1\\|\2|>", text)


def render(turns: list[tuple[str | None, str]], assistant: str | None,
           narrators: tuple[str, ...] = NARRATORS) -> tuple[str, list[tuple[int, int]]]:
    """The dialogue with `assistant` as the assistant, and the spans (code points) to train on.

    A trained span is what the assistant says with the mark that ends the turn.
    Marks within texts and names get a backslash: `<\\|im_end|>`.
    """
    parts, spans, at = [], [], 0
    for speaker, text in turns:
        if speaker is not None and speaker == assistant:
            who = "assistant"
        elif speaker in narrators:
            who = speaker
        else:
            who = f"user name={' '.join(escaped(speaker).split())}" if speaker else "user"
        turn = TURN.format(who=who, text=escaped(text))
        if who == "assistant":
            spans.append((at + len("<|im_start|>assistant\n"), at + len(turn) - 1))
        parts.append(turn)
        at += len(turn)
    return "".join(parts), spans


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", narrators: tuple[str, ...] = NARRATORS) -> DataFrame:
    """conversation, assistant, part, text and trained spans: every dialogue once for each of its participants.

    Turns go by number, null first, then by speaker and text; exact copies of a
    turn count once, and a null text is empty. Whoever has no name is a plain
    user and no participant. A dialogue without participants is rendered once,
    with a null assistant and nothing to train on. Turns without a conversation
    form one of their own.
    """
    said = turns.select(turns[conversation].alias("conv"), turns[turn].alias("turn"),
                        turns[speaker].cast("string").alias("speaker"),
                        F.coalesce(turns[text], F.lit("")).alias("text")).distinct()
    ordered = said.withColumn("place", F.struct("conv", "turn", "speaker", F.xxhash64("text"), "text"))
    # Ranks over the whole table put a dialogue's turns in order without one task having to hold them.
    ranked, held = with_rank(ordered, "place")
    ranked = saved(ranked.drop("place"), "ranked")
    held.unpersist()
    first = ranked.groupBy(F.col("conv").alias("of")).agg(F.min("rank").alias("first"))
    people = ranked.where(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*narrators)) \
        .select(F.col("conv").alias("with"), F.col("speaker").alias("assistant")).distinct()
    views = first.join(people, F.col("of").eqNullSafe(F.col("with")), "left").select("of", "first", "assistant")
    parts = (ranked.join(views, F.col("conv").eqNullSafe(F.col("of")))
             .withColumn("part", F.floor((F.col("rank") - F.col("first")) / PART_TURNS).cast("int"))
             .groupBy("conv", "assistant", "part")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "speaker", "text"))).alias("turns")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            done = [render([(t["speaker"], t["text"]) for t in said], who, narrators)
                    for said, who in zip(batch.column("turns").to_pylist(), batch.column("assistant").to_pylist())]
            marked = [[{"start": a, "end": b} for a, b in trained] for _, trained in done]
            yield pa.record_batch({c: batch.column(c) for c in ("conv", "assistant", "part")}
                                  | {"text": pa.array([t for t, _ in done], pa.string()),
                                     "trained": pa.array(marked, spans)})

    kind = turns.schema[conversation].dataType.simpleString()
    return parts.mapInArrow(run, f"conv {kind}, assistant STRING, part INT, {RENDERED}") \
        .withColumnRenamed("conv", conversation)
