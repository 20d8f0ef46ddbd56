"""Language identification by cross-parsing with suffix automata."""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingstat.llm.runs import read_documents

# Labelled text kept for each language, and how much of it one document may give.
CHARS_PER_LANGUAGE = 12_000
CHARS_PER_DOCUMENT = 600
UNKNOWN = "und"
# Characters parsed in one go, and how many such blocks step forward together.
BLOCK = 256
BLOCKS_AT_ONCE = 8192


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """The transitions of the smallest automaton that accepts every substring of ``text``."""
    states, links, lengths, last = [{}], [-1], [0], 0
    for char in text:
        new = len(states)
        states.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at = last
        while at >= 0 and char not in states[at]:
            states[at][char] = new
            at = links[at]
        if at >= 0:
            target = states[at][char]
            if lengths[target] == lengths[at] + 1:
                links[new] = target
            else:
                copy = len(states)
                states.append(dict(states[target]))
                links.append(links[target])
                lengths.append(lengths[at] + 1)
                while at >= 0 and states[at].get(char) == target:
                    states[at][char] = copy
                    at = links[at]
                links[target] = links[new] = copy
        last = new
    return states


def packed_rows(rows: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(base, owner, target) of a sparse table whose rows are laid over each other's gaps.

    Column c of row r is at ``base[r] + c``, and it is filled if ``owner`` names r there.
    The size follows the filled entries, not the columns.
    """
    base, single = np.zeros(len(rows), dtype=np.int64), []
    owner = np.full(4 * width + 4096, -1, dtype=np.int32)
    at = width  # Rows without entries point below it, where nothing is filled.
    for row in sorted(range(len(rows)), key=lambda r: -len(rows[r])):
        if len(rows[row]) < 2:
            single += [row] * len(rows[row])
            continue
        columns = np.array(sorted(rows[row]))
        while True:
            if at + 1024 + width > len(owner):
                owner = np.concatenate([owner, np.full(len(owner), -1, dtype=np.int32)])
            slots = at + np.flatnonzero(owner[at:at + 1024] < 0)
            fits = slots[(owner[slots[:, None] + (columns - columns[0])] < 0).all(axis=1)]
            if len(fits):
                break
            at += 1024
        base[row] = fits[0] - columns[0]
        owner[base[row] + columns] = row
    owner = np.concatenate([owner, np.full(len(single) + width, -1, dtype=np.int32)])
    for row, slot in zip(single, width + np.flatnonzero(owner[width:] < 0)):
        base[row] = slot - next(iter(rows[row]))
        owner[slot] = row
    owner = owner[:max(np.flatnonzero(owner >= 0), default=0) + width + 1]
    target = np.zeros(len(owner), dtype=np.int32)
    for row, steps in enumerate(rows):
        for column, value in steps.items():
            target[base[row] + column] = value
    return base, owner, target


class CrossParser:
    """Counts, for each language, the longest matches that a text consists of.

    The automata of all languages share one packed table of next states, so its size
    follows the samples and not the number of letters. A character that the state can't
    take ends a phrase and starts one anew, and one that the language never has is a phrase
    of its own. Anything but a letter ends a phrase at no further cost.
    """

    def __init__(self, samples: dict[str, str]) -> None:
        self.languages = sorted(samples)
        letters = sorted({c for text in samples.values() for c in text if c.isalpha()})
        symbols = {letter: i + 2 for i, letter in enumerate(letters)}  # 0: other text, 1: an unknown letter
        self.codes = np.array([symbols.get(c, c.isalpha()) for c in map(chr, range(0x110000))], dtype=np.int32)
        rows: list[dict[int, int]] = []
        self.starts = np.zeros((len(samples), 1), dtype=np.int32)
        # The state that a symbol leads to from the start of each language.
        self.first = np.zeros((len(samples), len(letters) + 2), dtype=np.int32)
        for i, lang in enumerate(self.languages):
            self.starts[i] = self.first[i] = start = len(rows)
            steps = [{symbols[char]: start + target for char, target in state.items() if char in symbols}
                     for state in suffix_automaton(samples[lang])]
            for symbol, target in steps[0].items():
                self.first[i, symbol] = target
            rows += [{}, *steps[1:]]
        self.lacks = (self.first == self.starts).astype(np.int32)
        self.lacks[:, 0] = 0
        self.base, self.owner, self.target = packed_rows(rows, len(letters) + 2)

    def _codes(self, text: str) -> np.ndarray:
        """The symbols of a text of many blocks, one row for each position in a block."""
        points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        return self.codes[points].reshape(-1, BLOCK).T.copy()

    def count(self, texts: list[str]) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns), parsed in blocks of BLOCK characters."""
        counts = np.zeros((len(texts), len(self.languages)), dtype=np.int64)
        blocks = ((i, text[at:at + BLOCK - 1].ljust(BLOCK, "\0"))
                  for i, text in enumerate(texts) for at in range(0, len(text), BLOCK - 1))
        while part := list(islice(blocks, BLOCKS_AT_ONCE)):
            state = np.repeat(self.starts, len(part), axis=1)
            found = np.zeros(state.shape, dtype=np.int32)
            for symbols in self._codes("".join(block for _, block in part)):
                at = self.base[state] + symbols
                goes_on = self.owner[at] == state
                found += np.where(goes_on, 0, self.lacks[:, symbols] + (state != self.starts))
                state = np.where(goes_on, self.target[at], self.first[:, symbols])
            np.add.at(counts, [i for i, _ in part], found.T)
        return counts

    def identify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, score) of each text; the language with the fewest phrases wins.

        The score is the runner-up's share of both languages' phrases: 0.5 for a tie, near 1
        for a clear case, and 1 if only one language is known. Ties go to the first name.
        """
        texts = [text.lower() if text else "" for text in texts]
        result = []
        for text, counts in zip(texts, self.count(texts)):
            if not self.languages or not any(c.isalpha() for c in text):
                result.append((UNKNOWN, 0.0))
                continue
            order = np.argsort(counts, kind="stable")[:2]
            best, other = counts[order[0]], counts[order[-1]]
            result.append((self.languages[order[0]],
                           float(other / (best + other)) if len(order) > 1 else 1.0))
        return result


def language_samples(labelled: DataFrame, chars: int = CHARS_PER_LANGUAGE) -> dict[str, str]:
    """``chars`` characters of labelled text for each language.

    Documents are picked by the hash of their id, so that the driver gets about
    3 * ``chars`` characters for each language however many documents there are.
    """
    labelled = labelled.where("lang is not null and length(text) > 0").select(
        "lang", "text", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("draw"))
    usable = F.least(F.length("text"), F.lit(CHARS_PER_DOCUMENT))
    sizes = labelled.groupBy("lang").agg(F.sum(usable)).collect()
    if not sizes:
        return {}
    limit = F.create_map(*[F.lit(x) for lang, n in sizes for x in (lang, int(min(1, 3 * chars / n) * (1 << 30)))])
    rows = labelled.where(F.col("draw") < limit[F.col("lang")]).select(
        "lang", "draw", F.substring("text", 1, CHARS_PER_DOCUMENT).alias("text")).collect()
    texts: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.draw, r.text)):
        texts[row.lang] = (texts.get(row.lang, "") + row.text.lower() + "\n")[:chars]
    return texts


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, learned from (doc_id, text, lang) of ``labelled``.

    A text that is null or has no letter gets ``und`` and the score 0, and so does every
    text if nothing is labelled.
    """
    # CHARS_PER_LANGUAGE bounds the states of each language and their steps, and so the table.
    parser = docs.sparkSession.sparkContext.broadcast(CrossParser(language_samples(labelled)))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(parser.value.identify(list(texts)), columns=["lang_pred", "score"])

    return docs.select("doc_id", predict("text").alias("p")).select("doc_id", "p.lang_pred", "p.score")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    Documents whose crc32 of the id leaves 2 when divided by 4 are held out of the
    training, so that their predictions show the accuracy on unseen text.
    """
    docs = read_documents(spark, base).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
