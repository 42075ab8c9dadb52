import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from scrutin.llm.bpe import count_tokens
from scrutin.llm.packing import pack, plan_sequences

ODD = [*" \t\n\r\x0b\x1c\x85\xa0 ", "a", "b", "É", "'s", "'re", "12", "½", "!", "?!", "<|endoftext|>", "漢字", "🙂", "́", "İ", "Σ", " the", " of"]


def odd_texts(n):
    rng = random.Random(n)
    texts = ["".join(rng.choices(ODD, k=rng.randint(0, 60))) for _ in range(n)]
    return [*texts, None, "", "a" * 5000, "word " * 3000, "  \n\n x", texts[0], texts[0]]


def file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_library(spark):
    texts = odd_texts(400)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, file("byte_bpe_50k.json").read_text()).collect()}
    library = Tokenizer.from_file(str(file("byte_bpe_50k.json")))
    for i, text in enumerate(texts):
        assert got[i] == (len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids)), repr(text)


def test_packed_pieces_hold_all_tokens_without_gaps(spark):
    texts, capacity = odd_texts(300), 64
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    rows = pack(docs, file("word_bpe_49k.json").read_text(), capacity, keep=["doc_id"], with_ids=True).collect()
    library = Tokenizer.from_file(str(file("word_bpe_49k.json")))
    pieces, total = {}, 0
    for r in rows:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        pieces.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [x for r in own for x in r.ids] == ids
        assert [r.start for r in own] == list(range(0, len(ids), capacity)) and [r.piece for r in own] == list(range(len(own)))
        total += len(ids)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for slots in sequences.values():
        ends = [0]
        for offset, length in sorted(slots):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= capacity
    assert -(-total // capacity) <= len(sequences) <= first_fit([r.length for r in rows], capacity)


def first_fit(items, capacity):
    """The number of bins when the largest item left goes to the first bin with room."""
    rooms = []
    for n in sorted(items, reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= n), len(rooms))
        rooms[at:] = [(rooms[at] if at < len(rooms) else capacity) - n, *rooms[at + 1 :]]
    return len(rooms)


def fewest(items, capacity):
    """The smallest number of bins, by trying every assignment."""
    best = [len(items)]

    def place(i, bins):
        if len(bins) >= best[0]:
            return
        if i == len(items):
            best[0] = len(bins)
            return
        for j in range(len(bins)):
            if bins[j] + items[i] <= capacity:
                place(i + 1, bins[:j] + [bins[j] + items[i]] + bins[j + 1 :])
        place(i + 1, [*bins, items[i]])

    place(0, [])
    return best[0]


def test_plans_are_optimal_on_small_cases():
    rng = random.Random(4)
    for _ in range(200):
        items = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 10))), reverse=True)
        plan = plan_sequences(dict(Counter(items)), 20)
        assert Counter(n for filling, copies in plan for n in filling * copies) == Counter(items)
        assert all(sum(filling) <= 20 for filling, _ in plan)
        assert sum(copies for _, copies in plan) == fewest(items, 20)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(docs, file("word_bpe_49k.json").read_text()).count() == 0
    assert count_tokens(docs, file("byte_bpe_50k.json").read_text()).count() == 0
