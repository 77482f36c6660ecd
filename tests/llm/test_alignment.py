"""Alignments equal a plain comparison of byte offsets."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from pulseboard.llm import alignment, bpe


@pytest.fixture(scope="module")
def files():
    return bpe.read_vocabulary(), alignment.read_model()


@pytest.fixture(scope="module")
def plain(files):
    """Aligns a text token by token with the public libraries."""
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a_bytes, b_bytes = bpe.Vocabulary(files[0]).bytes, alignment.piece_bytes(b)

    def align(text):
        if not text:
            return [], 0, 0
        first, second = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        if b"".join(b_bytes[i] for i in second) != (" " + text).encode():
            return [], 0, 0
        groups, j, b_end, a_end, x, y = [], 0, 0, 0, [], []
        for i in first:
            x.append(i)
            a_end += len(a_bytes[i])
            while b_end < a_end:
                y.append(second[j])
                b_end += len(b_bytes[second[j]])
                j += 1
            if a_end == b_end:
                groups.append((x, y))
                x, y = [], []
        return groups, len(first), len(second)
    return align


def written(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_equals_plain_alignment(files, plain):
    rng = random.Random(3)
    pieces = ["the", " ", "   ", "\n", "isn't", "42", "é", "!?", " tokenisation", "日本", "🙂", "<|endoftext|>", "▁", "<s>", "\x00"]
    aligner = alignment.Aligner(*files)
    texts = ["".join(rng.choices(pieces, k=rng.choice([0, 1, 3, 40]))) for _ in range(400)] + ["ab" * 50_000, "one two " * 30_000]
    for text, (n_a, n_b, groups, links) in zip(texts, aligner.align(texts)):
        want, *sizes = plain(text)
        assert [n_a, n_b] == sizes and groups == written(want)
        numbers = memoryview(links).cast("I")
        assert [int(aligner.pairs[k]) for k in numbers] == [a[-1] << 32 | b[-1] for a, b in want]


def test_link_counts_and_odd_rows(spark, files, plain):
    texts = [None, "", "the cat sat", "the cats sat on the mat.", "the cat sat", "a▁b"]
    df = spark.createDataFrame([(i or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    aligned = alignment.align_texts(df, *files)
    pairs = alignment.Aligner(*files).pairs
    got = alignment.judge_links(aligned, pairs, alignment.count_links(aligned, len(pairs))).collect()
    groups = [plain(t or "")[0] for t in texts]
    counts = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = [(i, len(g), sum(counts[a[-1], b[-1]] == best[b[-1]] for a, b in g), sum(counts[a[-1], b[-1]] for a, b in g))
            for i, g in enumerate(groups)]
    assert sorted((r.doc_id or 0, r.n_links, r.n_best, r.count_sum) for r in got) == want
    assert alignment.align_texts(df.limit(0), *files).count() == 0
