"""Conversations as token ids for training, with a mask for the loss.

Roles and texts are encoded each on its own, and reserved ids are put between
them, so nothing in a text can turn into a control token. Control strings that
a text happens to hold are escaped as well, because the formatted text may be
encoded again elsewhere. A turn reads

    <|im_start|>role\\ntext<|im_end|>\\n
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.bpe import ByteBpe, decode, slices, tokenizer

START, END = "<|im_start|>", "<|im_end|>"
#: A control string with any number of escapes in it.
CONTROL = r"<\|(\\*)(im_start|im_end)\|>"


@dataclass(frozen=True)
class Template:
    """The rank file for ordinary text and the first of the two ids that are reserved for turn marks."""

    ranks: bytes
    first_reserved: int = 50256
    loss_roles: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    """Put one more backslash into every control string, so that none is left as it is."""
    return F.regexp_replace(text, CONTROL, r"<|$1\\$2|>")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\|\\(\\*)(im_start|im_end)\|>", "<|$1$2|>")


def assemble(bpe: ByteBpe, roles: list[str], texts: list[str], in_loss: np.ndarray, reserved: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all turns, their loss mask, and where each turn ends.

    The mask is a running sum over marks: +1 where a text that counts begins,
    and -1 where it ends.
    """
    pieces = [part for role, text in zip(roles, texts, strict=True) for part in (role + "\n", text, "\n")]
    ids, ends = bpe.encode(pieces)
    sizes = np.diff(ends, prepend=0).reshape(-1, 3)
    # slots of a turn: start mark, role, text, end mark, line end
    slots = np.stack([np.ones(len(sizes)), sizes[:, 0], sizes[:, 1], np.ones(len(sizes)), sizes[:, 2]], axis=1).astype(np.int64)
    stops = np.cumsum(slots).reshape(-1, 5)
    out = np.full(int(stops[-1, -1]) if len(stops) else 0, -1, dtype=np.int32)
    out[stops[:, 0] - 1], out[stops[:, 3] - 1] = reserved, reserved + 1
    out[out == -1] = ids
    marks = np.zeros(len(out) + 1, dtype=np.int64)
    np.add.at(marks, stops[in_loss, 1], 1)
    np.add.at(marks, stops[in_loss, 2], -1)
    return out, np.cumsum(marks)[:-1] > 0, stops[:, -1]


def format_turns(turns: DataFrame, template: Template, role: str = "role", text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``loss_mask`` to every turn; columns of these names are replaced.

    A conversation's sequence is that of its turns, one after the other. Turns
    stay in rows of their own, so that no conversation is too long for a row.
    Null roles and texts count as empty. Line ends in a role are written as ``\\n``.
    """

    @F.arrow_udf("ids array<int>, mask array<boolean>")
    def formatted(roles: pa.Array, texts: pa.Array) -> pa.Array:
        bpe, ids, masks, ends, at, total = tokenizer(template.ranks), [], [], [np.zeros(1, dtype=np.int64)], 0, 0
        for part in slices(texts):
            names = roles[at : at + len(part)].to_pylist()
            found, mask, stops = assemble(bpe, names, part, np.isin(names, template.loss_roles), template.first_reserved)
            ids.append(found)
            masks.append(mask)
            ends.append(stops + total)
            at, total = at + len(part), total + len(found)
        offsets = pa.array(np.concatenate(ends).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, dtype=kind), *parts])))
                 for kind, parts in ((np.int32, ids), (np.bool_, masks))]
        return pa.StructArray.from_arrays(lists, ["ids", "mask"])

    name = F.replace(F.replace(F.coalesce(F.col(role), F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    made = turns.withColumn("_made", formatted(escape(name), escape(F.coalesce(F.col(text), F.lit("")))))
    return made.withColumns({"token_ids": F.col("_made.ids"), "loss_mask": F.col("_made.mask")}).drop("_made")


def read_back(formatted: DataFrame, template: Template) -> DataFrame:
    """Add what the ids of a turn say: ``role``, ``text``, ``loss_text`` (null if no token counts) and ``formatted_chars``."""
    start, end = F.lit(template.first_reserved), F.lit(template.first_reserved + 1)
    ids = F.col("token_ids")
    inside = F.slice(ids, F.array_position(ids, start).cast("int") + 1, (F.array_position(ids, end) - F.array_position(ids, start) - 1).cast("int"))
    masked = F.transform(F.filter(F.arrays_zip("token_ids", "loss_mask"), lambda t: t["loss_mask"]), lambda t: t["token_ids"])
    whole = formatted.withColumns({"_turn": decode(inside, template.ranks).cast("string"), "_loss": decode(masked, template.ranks).cast("string")})
    cut = F.instr("_turn", "\n")
    name = unescape(F.substring(F.col("_turn"), F.lit(1), cut - 1))
    name = F.regexp_replace(F.regexp_replace(name, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
    return whole.withColumns({
        "role": name,
        "text": unescape(F.substring(F.col("_turn"), cut + 1, F.char_length("_turn"))),
        "loss_text": F.when(F.exists("loss_mask", lambda m: m), unescape(F.col("_loss"))),
        "formatted_chars": F.char_length("_turn") + len(START) + len(END) + 1,
    }).drop("_turn", "_loss")


def digest_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of turns of one conversation. Texts are hashed as they pass, so a run may have any length."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, turns, loss, counts = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

    def row() -> dict[str, object]:
        return dict(zip(names, (current, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]), strict=True))

    schema = pa.schema(list(zip(names, (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True)))
    for batch in batches:
        done = []
        for turn in batch.to_pylist():
            if counts[0] and turn["conv_id"] != current:
                done.append(row())
                turns, loss, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            current = turn["conv_id"]
            turns.update(f"{turn['role']}\n{turn['text']}\n".encode())
            loss.update((turn["loss_text"] or "").encode())
            counts = [counts[0] + 1, counts[1] + len(turn["loss_text"] or ""), counts[2] + turn["formatted_chars"]]
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if counts[0]:
        yield pa.RecordBatch.from_pylist([row()], schema=schema)


def conversation_digests(conversations: DataFrame, template: Template) -> DataFrame:
    """Format all conversations, read them back from their ids, and sum each up in one row.

    ``turns_sha256`` covers role, line end, text and line end of each turn, and
    ``loss_sha256`` the texts under the loss mask. Turns follow each other by
    ``turn``, then by role and text; a null ``turn`` comes first.
    """
    turns = read_back(format_turns(conversations.select("conv_id", "turn", "role", "text"), template), template)
    turns = turns.drop("token_ids", "loss_mask").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return turns.mapInArrow(
        digest_sorted,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
