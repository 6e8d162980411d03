"""Token alignment against a simple version that walks every text by itself."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from eventlens.llm import queries, token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder with vocabulary files")

#: Texts with runs of blanks, other scripts, and strings that look like special tokens.
ODD = [None, "", " ", "  ", "a", "\n", " a  b", "x \n y\n\n  z", "▁x", "<s> <|endoftext|> </s> <0x41>", "é" * 700, "日本 語  　 x", "a  b",
       "'s 't it's", "\x1c a \x85 b", "A\tB  C", "🎈 🎈🎈", " " * 40 + "q", "0 1 22 333", "é ﬁ ²", "a", "word " * 3000, "word  ", "word\n "]


def _simple(texts):
    """Ids and cuts of every text with the tokenizers' own files."""
    a = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in plain)}
    out = []
    for text in texts:
        in_a, in_b = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in in_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in in_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            out.append(([], [], [], []))
            continue
        ends_a, ends_b = np.cumsum([*map(len, bytes_a)]).tolist(), np.cumsum([*map(len, bytes_b)]).tolist()
        cuts = sorted({*ends_a} & {*ends_b})
        groups = ["|".join(",".join(str(i) for i, e in zip(ids, ends) if low < e <= cut) for ids, ends in ((in_a, ends_a), (in_b, ends_b)))
                  for low, cut in zip([0, *cuts], cuts)]
        out.append((in_a, in_b, groups, [(in_a[ends_a.index(c)], in_b[ends_b.index(c)]) for c in cuts]))
    return out


def test_links_and_groups_equal_a_simple_version(spark, tmp_path):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices("abc déñ,.'1 \n", k=rng.randrange(300))) for _ in range(60)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    simple = _simple(texts)
    counts = Counter(link for *_, links in simple for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    got = queries.token_links(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, (a, b, groups, links) in zip(got, simple, strict=True):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        assert tuple(row)[1:] == (len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
                                  sum(counts[x] for x in links), digest), texts[row.doc_id]


def test_long_stretches_and_empty_input(spark):
    ends = np.arange(3, 30_000, 3), np.arange(5, 30_000, 5)
    for cuts in ([0, 30_000], [0, 7, 8, 9000, 30_000]):
        a, b = token_alignment.merge_in_lockstep(*ends, np.array(cuts))
        assert (ends[0][a] == np.arange(15, 30_000, 15)).all() and (ends[1][b] == ends[0][a]).all()
    files = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([("x", None, 1.5)], "groups string, text string, n_a double")  # names that clash are replaced
    found = token_alignment.align_texts(docs, *files)
    assert found.columns == ["text", "n_a", "n_b", "groups", "links"] and tuple(found.first()) == (None, 0, 0, "", [])
    scored = token_alignment.link_scores(found, token_alignment.link_counts(found), files[1])
    assert (scored.first().n_best, scored.first().count_sum) == (0, 0)
    assert token_alignment.align_texts(docs.limit(0), *files).count() == 0
