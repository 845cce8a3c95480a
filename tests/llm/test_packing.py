import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from agrolake.llm.packing import best_fit, pack, packed_documents, token_pieces
from agrolake.llm.subwords import SubwordIds, tokenizer_json
from tests.llm.rows import documents

TEXTS = ["it's <|endoftext|>x a", "été ΑΣ İI x_y __ a1b22 ½ ² ١٢ a\xa0b a b a\x1cb a\x85b \x00", None, "",
         "don'T 'S ª º ¿que? ña’s 中文字 ก็ ﬁ é", bytes(range(1, 256)).decode("latin-1")]


def test_ids_equal_the_tokenizers_own():
    ours, plain = SubwordIds(tokenizer_json()), Tokenizer.from_str(tokenizer_json())
    for text in TEXTS:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ours.text(text), "<u4").tolist() == ids


def test_packing_is_gapless_and_restores_every_text(spark):
    docs = documents(spark, [(500 + i, t, "s", None, None, None) for i, t in enumerate(TEXTS)])
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = sorted((r.doc_id or -1, plain.encode(r.text or "", add_special_tokens=False).ids + [0])
                  for r in docs.collect())
    rows = packed_documents(docs, 256, with_ids=True).collect()
    texts, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        assert crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length and r.length <= 256
        texts[r.id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        bins[r.sequence_id].append((r.offset, r.length))
    for ident, ids in want:
        if ident not in (-1, 9):  # made-up rows that repeat an identifier
            assert sum((part for _, part in sorted(texts[ident])), []) == ids
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert packed_documents(docs.limit(0), 256).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_limit_holds(rule):
    lengths = np.sort(np.random.default_rng(3).integers(1, 100, 2000))[::-1]
    bins, _ = best_fit(lengths, (200, 5, 12_000), (1, 1, 1), rule)
    for b in np.unique(bins):
        inside = lengths[bins == b].astype(float)
        assert inside.sum() <= 200 and len(inside) <= 5 and (inside ** 2).sum() <= 12_000


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_pieces_go_where_all_three_residuals_say(rule):
    lengths = np.sort(np.random.default_rng(5).integers(1, 100, 600))[::-1]

    def rooms(weights, capacity=np.array([200, 9, 15_000.0])):
        """Go through every open sequence for each piece."""
        rooms = []
        for n in lengths.tolist():
            need = np.array([n, 1, n * n])
            fits = [i for i, room in enumerate(rooms) if (room >= need).all()]
            cost = {"norm": lambda i: (((rooms[i] - need) / capacity) ** 2 * weights).sum(),
                    "dot": lambda i: -(rooms[i] * need / capacity ** 2 * weights).sum()}[rule]
            if fits:
                rooms[min(fits, key=cost)] -= need
            else:
                rooms.append(capacity - need)
        return sorted(map(tuple, rooms))

    weights = np.array([1, 0.37, 0.61])
    bins, _ = best_fit(lengths, (200, 9, 15_000), weights, rule)
    inside = [lengths[bins == b].astype(float) for b in np.unique(bins)]
    got = sorted((200 - x.sum(), 9.0 - len(x), 15_000 - (x ** 2).sum()) for x in inside)
    assert got == rooms(weights) != rooms(np.array([1, 0, 0]))


def test_a_piece_over_a_limit_is_an_error(spark):
    pieces = token_pieces(documents(spark), max_tokens=256)
    with pytest.raises(Exception, match="over a sequence's limits"):
        pack(pieces, 256, max_attention=100.0).count()
