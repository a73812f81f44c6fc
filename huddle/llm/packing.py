"""Packing documents into training sequences, next to the documents most like them.

Documents are ordered by the terms they would share with others, wherever they are stored, and cut
into shards. Each shard gets an inverted index with BM25 weights, where the rarity of a term is that
in the whole corpus. The first unplaced document opens a sequence; its nearest unused neighbours fill
it up, and the last of them is cut where the sequence is full. What is left of a shard at its end
fills sequences whose lengths are powers of two, so that no sequence needs padding.
"""

from __future__ import annotations

import re
import zlib
from codecs import charmap_decode
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.llm.common import free_kept, kept, prepare_python, stored

PIECE = ("id string, start long, length long, ids_crc32 long, doc_tokens long, "
         "sequence_id long, offset long")
TOKENS = "id string, row long, tokens binary, terms array<int>, held array<long>"


#: Latin letters, and the signs that may follow them. Each of both is a token or several of its own.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def id_type(terms: int) -> str:
    """The type of token ids below ``terms``: two bytes each if that is enough, else four."""
    return "<u2" if terms <= 1 << 16 else "<u4"


def _byte_letters() -> str:
    """The letter that stands for each byte in the vocabulary of a tokenizer that works on bytes."""
    from tokenizers.pre_tokenizers import ByteLevel

    letters = set(ByteLevel.alphabet())
    others = iter(sorted(c for c in letters if ord(c) > 255))
    return "".join(chr(b) if chr(b) in letters else next(others) for b in range(256))


class WordTokenizer:
    """Token ids of whole texts by a tokenizer that drops white space, each distinct word encoded once.

    Such a tokenizer never joins what stands on both sides of a space, so the ids of a text are
    those of its words in turn. It must also keep letters and signs apart.
    """

    def __init__(self, definition: str, most_chars: int = 1 << 22):
        from tokenizers import Tokenizer

        self.tokenizer, self.letters = Tokenizer.from_str(definition), _byte_letters()
        self.kind = id_type(self.tokenizer.get_vocab_size())
        letters = "".join(filter(_PLAIN.fullmatch, map(chr, range(256))))
        normalizer, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.plain = (bool(normalizer and cut) and normalizer.normalize_str(letters) == letters.lower()
                      and [w for w, _ in cut.pre_tokenize_str(letters.lower())] == [self._as_bytes(letters.lower())])
        self.most_chars, self.chars, self.known, self.before = most_chars, 0, {}, {}

    def __call__(self, texts: Iterable[str], batch_chars: int = 1 << 22) -> Iterator[np.ndarray]:
        waiting, chars = [], 0
        for text in texts:
            waiting.append(text.replace("\n", " "))
            chars += len(text)
            if chars > batch_chars:
                yield from self._ids(waiting)
                waiting, chars = [], 0
        yield from self._ids(waiting)

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Only distinct words are looked up; Arrow finds them and puts their ids in place."""
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        ids = pa.array(self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        _, ends, data = ids.take(words.indices).buffers()
        if texts:
            ends = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()] // np.dtype(self.kind).itemsize
            yield from np.split(np.frombuffer(data, self.kind, ends[-1]), ends[1:-1])

    def _look_up(self, words: list[str]) -> list[bytes]:
        if self.chars > self.most_chars:
            self.known, self.before, self.chars = {}, self.known, 0  # words in use come back from there
        known, before = self.known, self.before
        found = list(map(known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        letters, others, parts = set(), set(), []
        for i in missing:
            word = words[i]
            self.chars += len(word)
            if word in before:
                known[word] = before[word]
            elif self.plain and (match := _PLAIN.fullmatch(word)):
                start, signs = match.groups()
                start = start.lower()
                letters.add(start)
                if start != word:
                    others.add(signs)
                    parts.append((word, start, signs))
            else:
                others.add(word)
        self._learn_letters(list(letters.difference(known)))
        self._learn(list(others.difference(known)))
        for word, start, signs in parts:
            known[word] = known[start] + known[signs]
        for i in missing:
            found[i] = known[words[i]]
        return found

    def _keep(self, words: list[str], ids: list[int], ends: list[int]) -> None:
        size = np.dtype(self.kind).itemsize
        data, ends = np.array(ids, self.kind).tobytes(), [size * end for end in ends]
        self.known.update(zip(words, map(data.__getitem__, map(slice, [0, *ends], ends))))

    def _learn(self, words: list[str]) -> None:
        if words:
            found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
            self._keep(words, found.ids, np.bincount(found.word_ids, minlength=len(words)).cumsum().tolist())

    def _as_bytes(self, word: str) -> str:
        return word if word.isascii() else charmap_decode(word.encode(), "strict", self.letters)[0]

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of small letters. They are ready for the model, which is faster than encoding a text."""
        ids, ends, encode = [], [], self.tokenizer.model.tokenize
        for word in words:
            ids += [token.id for token in encode(self._as_bytes(word))]
            ends.append(len(ids))
        self._keep(words, ids, ends)


def term_rarity(held: np.ndarray, docs: int) -> np.ndarray:
    """The BM25 weight of each term by the number of documents that hold it."""
    return np.log1p((docs - held + 0.5) / (held + 0.5))


class Bm25Index:
    """BM25 weights of each term in each document of a shard, listed by term.

    rarity: that of each term in the whole corpus; in the shard if not given.
    """

    def __init__(self, docs: list[np.ndarray], k1: float = 1.2, b: float = 0.75, query_terms: int = 32,
                 rarity: np.ndarray | None = None):
        self.docs, self.query_terms = docs, query_terms
        sizes = np.array([len(d) for d in docs])
        pairs = np.concatenate(docs).astype(np.int64)
        pairs <<= 32
        pairs += np.repeat(np.arange(len(docs), dtype=np.int32), sizes)
        pairs.sort()
        first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        times = np.diff(first, append=len(pairs)).astype(np.float32)
        pairs = pairs[first]
        self.doc = (pairs & 0xFFFFFFFF).astype(np.int32)
        pairs >>= 32
        self.starts = np.searchsorted(pairs, np.arange(int(pairs[-1]) + 2))
        self.rarity = term_rarity(np.diff(self.starts), len(docs)) if rarity is None else rarity
        length = ((1 - b + b * sizes / sizes.mean()) * k1).astype(np.float32)[self.doc]
        self.weight = self.rarity.astype(np.float32)[pairs] * times * np.float32(k1 + 1) / (times + length)

    def neighbours(self, doc: int, unused: np.ndarray, most: int) -> np.ndarray:
        """Unused documents that share the rarest terms of ``doc``, best first, ties in order.

        Terms that only ``doc`` holds are left out. If no unused document has any of the rarest
        others, the next ones are tried.
        """
        terms = np.unique(self.docs[doc]).astype(np.int64)
        terms = terms[self.starts[terms + 1] - self.starts[terms] > 1]
        terms = terms[np.argsort(-self.rarity[terms], kind="stable")]
        for at in range(0, len(terms) if unused.any() else 0, self.query_terms):
            spans = [slice(self.starts[t], self.starts[t + 1]) for t in terms[at:at + self.query_terms]]
            score = np.bincount(np.concatenate([self.doc[s] for s in spans]),
                                np.concatenate([self.weight[s] for s in spans]), len(self.docs)) * unused
            score[doc] = 0
            best = np.argpartition(-score, most)[:most] if most < len(score) else np.arange(len(score))
            best = best[score[best] > 0]
            if len(best):
                return best[np.lexsort((best, -score[best]))]
        return np.zeros(0, np.int64)


def pack_shard(docs: list[np.ndarray], window: int, rarity: np.ndarray | None = None) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences, each a list of pieces (document, start, length).

    All have ``window`` tokens but for the last, whose lengths are powers of two.
    """
    start = np.zeros(len(docs), np.int64)
    size = np.array([len(d) for d in docs])
    for i in np.flatnonzero(size >= window):
        while size[i] - start[i] >= window:
            yield [(int(i), int(start[i]), window)]
            start[i] += window
    unused = size > start
    index = Bm25Index(docs, rarity=rarity)
    sequence, room = [], window
    for seed in range(len(docs)):
        if not unused[seed]:
            continue
        ahead = [seed]
        while ahead:
            for i in ahead:
                length = int(min(room, size[i] - start[i]))
                sequence.append((int(i), int(start[i]), length))
                start[i] += length
                room -= length
                unused[i] = start[i] < size[i]
                if not room:
                    yield sequence
                    sequence, room = [], window
                    break
            else:
                ahead = index.neighbours(seed, unused, 64).tolist()
                continue
            ahead = [seed] if unused[seed] else []
    left = window - room
    while left:
        power, part = 1 << (left.bit_length() - 1), []
        left -= power
        while power:
            i, at, length = sequence.pop(0)
            if length > power:
                sequence.insert(0, (i, at + power, length - power))
                length = power
            part.append((i, at, length))
            power -= length
        yield part


def tokenize(docs: DataFrame, tokenizer: str, terms: int, end_id: int, text_col: str, id_col: str) -> DataFrame:
    """The tokens of each document, and rows without tokens that say how many documents hold a term.

    terms: how many there can be; it decides the type of the stored ids.
    """
    prepare_python(docs.sparkSession)
    sent, kind = docs.sparkSession.sparkContext.broadcast(tokenizer), id_type(terms)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = kept(WordTokenizer, sent.value), np.array([end_id], kind)
        row, held = TaskContext.get().partitionId() << 40, np.zeros(terms, np.int64)
        for batch in batches:
            found = [np.concatenate([ids, end], dtype=kind) for ids in encode(batch["text"].fillna(""))]
            for ids in found:
                held[ids] += 1  # once for a term that the document repeats
            yield pd.DataFrame({"id": batch["id"], "row": np.arange(row, row + len(found)),
                                "tokens": [ids.tobytes() for ids in found], "terms": None, "held": None})
            row += len(found)
        some = np.flatnonzero(held)
        yield pd.DataFrame({"id": [None], "row": [row], "tokens": [None], "terms": [some], "held": [held[some]]})

    return docs.select(F.col(id_col).cast("string").alias("id"),
                       F.col(text_col).alias("text")).mapInPandas(read, TOKENS)


def order_by_terms(tokens: DataFrame, held: np.ndarray, rarity: np.ndarray, seed: int = 11) -> DataFrame:
    """Tokenized documents, dealt and sorted so that those with rare terms in common come together.

    The order is a MinHash weighted by rarity: the more two documents share, the likelier the same
    term comes first in both, and then the same second one. Terms of a single document don't count.
    Many documents alike are still dealt to several tasks, by their row.
    """
    place = -np.log(1 - np.random.default_rng(seed).random(len(rarity))) / rarity
    place[held < 2] = np.inf
    sent, kind = tokens.sparkSession.sparkContext.broadcast(place), id_type(len(held))

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for ids in batch:
                places = sent.value[np.frombuffer(ids, kind)]
                first = places.min()
                out.append((first, places.min(where=places > first, initial=np.inf)))
            yield pd.DataFrame(out, columns=["first", "second"])

    found = F.pandas_udf(find, "first double, second double")("tokens").alias("place")
    by = ["place.first", "place.second", "row"]
    return tokens.select("id", "row", "tokens", found).repartitionByRange(*by).sortWithinPartitions(*by)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = 2048,
                   shard_tokens: int = 1 << 22, text_col: str = "text",
                   id_col: str = "doc_id") -> DataFrame:
    """The pieces that documents are cut into, and the place of each piece in a sequence.

    tokenizer: the definition of a tokenizer that drops white space (see WordTokenizer). A
    document's tokens are its ids and ``end_id``; a null text has only that. Rows with a repeated
    or null id are packed like any other. A shard holds about ``shard_tokens`` tokens, or one longer
    document. Documents can meet in a sequence if they are in the same shard (see order_by_terms).
    """
    from tokenizers import Tokenizer

    terms = max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1)
    kind = id_type(terms)
    read = stored(tokenize(docs, tokenizer, terms, end_id, text_col, id_col), "tokens")
    tokens = read.where("tokens is not null")
    counts = (read.where("tokens is null").select(F.explode(F.arrays_zip("terms", "held")).alias("x"))
              .groupBy("x.terms").agg(F.sum("x.held").alias("held")).collect())
    held = np.zeros(terms, np.int64)
    for r in counts:
        held[r["terms"]] = r["held"]
    rarity = term_rarity(held, tokens.count())
    sent = docs.sparkSession.sparkContext.broadcast(rarity)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_kept()
        sequence = TaskContext.get().partitionId() << 40
        ids, held, size = [], [], 0

        def packed() -> pd.DataFrame:
            nonlocal sequence
            out = []
            for pieces_ in pack_shard(held, window, sent.value):
                offset = 0
                for i, start, length in pieces_:
                    check = zlib.crc32(held[i][start:start + length].astype("<u4").tobytes())
                    out.append((ids[i], start, length, check, len(held[i]), sequence, offset))
                    offset += length
                sequence += 1
            return pd.DataFrame(out, columns=[c.split()[0] for c in PIECE.split(", ")])

        for batch in batches:
            for doc, found in zip(batch["id"], batch["tokens"]):
                ids.append(doc)
                held.append(np.frombuffer(found, kind))
                size += len(held[-1])
                if size >= shard_tokens:
                    yield packed()
                    ids, held, size = [], [], 0
        if held:
            yield packed()

    packed_ = order_by_terms(tokens, held, rarity).select("id", "tokens").mapInPandas(pack, PIECE)
    return packed_.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col),
                          *packed_.columns[1:])
