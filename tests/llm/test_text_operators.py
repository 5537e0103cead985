"""Site lines, n-gram scores, shards, token files and pieces on odd documents."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sharewise.llm.sentence_pieces import decode_pieces, encode_pieces, load_pieces, model_path
from sharewise.llm.shared_files import new_file
from sharewise.llm.sharding import place
from sharewise.llm.site_lines import drop_site_lines
from sharewise.llm.tables import new_folder
from sharewise.llm.token_files import TokenFileWriter, read_token_file, read_token_files, write_token_files
from tests.llm.conftest import TEXTS


def test_site_lines(spark, documents, no_documents):
    rows = [(site, f"All rights reserved \n text {i}\n\n{'often' if i < 6 else 'rare'}") for site in ("x", None) for i in range(60)]
    got = drop_site_lines(spark.createDataFrame([*rows, ("small", "All rights reserved")], "source string, text string"), max_share=0.2).collect()
    for i in (0, 7):
        assert (None, f" text {i}\n\n{'often' if i < 6 else ''}".removesuffix("\n" if i else ""), 1 + (i > 5)) in [tuple(r) for r in got]
    assert ("small", "All rights reserved", 0) in [tuple(r) for r in got]
    same = drop_site_lines(documents)
    assert same.columns == [*documents.columns, "dropped_lines"]
    assert sorted((repr((r.doc_id, r.text, r.source)) for r in same.collect())) == sorted(map(repr, TEXTS))
    assert drop_site_lines(no_documents).count() == 0


def test_lines_on_a_hundredth_of_the_pages_go(spark):
    rows = [(f"s{i % 2}", f"Text {i}" + "\nRead more here" * (i % 100 < 2)) for i in range(2000)]
    assert {r.text for r in drop_site_lines(spark.createDataFrame(rows, "source string, text string")).collect()} == {f"Text {i}" for i in range(2000)}


def test_copies_keep_their_article_lines(spark):
    article = [f"Sentence {k} of an article that many pages carry." for k in range(12)]
    rows = [("\n".join([f"Page {i} tells of {i * k} other things." for k in range(1, 9)] + ["All rights reserved"])) for i in range(200)]
    exact = ["\n".join([*article, "All rights reserved"])] * 50
    edited = ["\n".join([*(f"{line} Edit {i}." if k == i % 12 else line for k, line in enumerate(article)), "All rights reserved"]) for i in range(50)]
    pages = spark.createDataFrame([("x", text) for text in rows + exact + edited], "source string, text string")
    got = sorted(r.text for r in drop_site_lines(pages).collect())
    assert got == sorted(text.removesuffix("\nAll rights reserved") for text in rows + exact + edited)


@pytest.mark.parametrize("words", [1, 60])
def test_a_menu_goes_however_short_the_pages_are(spark, words):
    menu = [f"Menu entry {k} of the site" for k in range(8)]
    own = [" ".join(f"w{i}" for _ in range(words)) for i in range(100)]
    article = [f"Sentence {k} of an article that some pages carry." for k in range(12)]
    copies = ["\n".join(f"{line} Edit {i}." if k == i % 12 else line for k, line in enumerate(article)) for i in range(30)]
    pages = spark.createDataFrame([("x", "\n".join([*menu, text])) for text in own + copies], "source string, text string")
    assert sorted(r.text for r in drop_site_lines(pages).collect()) == sorted(own + copies)


def test_shards(spark, documents, no_documents):
    rows = spark.range(4000).selectExpr("id AS doc_id", "repeat('é', id % 9) AS text").unionByName(documents.select("doc_id", "text"))
    got = place(rows).collect()
    assert len(got) == 4000 + len(TEXTS)
    sizes = Counter(r.shard for r in got)
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) < 1.4 * min(sizes.values())
    assert {r.grown_shard for r in got if r.grown_shard != r.shard} == {16}
    for shard, size in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))
    assert all((r["size"], r.text_crc32) == (2 * (r.doc_id % 9) + 1, zlib.crc32(("é" * (r.doc_id % 9)).encode())) for r in got if (r.doc_id or 0) > 10)
    assert place(no_documents).count() == 0


def test_token_files_code_whole_ids(tmp_path):
    ids = np.random.default_rng(1).choice([5, 77, 130, 40_201], 4_300_000)  # more than one group of blocks
    name = f"file:{tmp_path}/tokens.bin"
    with new_file(name) as stream:
        writer = TokenFileWriter(stream)
        writer.add(ids, pa.array([1, 2]), np.array([7, len(ids) - 7]))
        writer.close()
    assert os.path.getsize(tmp_path / "tokens.bin") < 3 / 8 * len(ids)
    assert np.array_equal(np.concatenate([part for _, part in read_token_file(name)]), ids)


def test_token_files_hold_what_the_tokenizer_gives(spark, documents, no_documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        content = file.read()
    got = read_token_files(write_token_files(documents, new_folder(spark, "tokens"), content)).orderBy("start").collect()
    encoded = []
    for doc_id, text, _ in TEXTS:
        ids = np.array([*Tokenizer.from_str(content).encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        encoded.append((doc_id, len(ids), zlib.crc32(ids.tobytes())))
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter(encoded)
    assert [r.doc_id for r in got] == sorted((i for i, *_ in TEXTS), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    assert read_token_files(write_token_files(no_documents, new_folder(spark, "tokens"), content)).count() == 0


def test_pieces_round_trip_and_are_the_best_cut(spark, documents):
    pieces = load_pieces(model_path())
    odd = spark.createDataFrame([(1, "▁ real ▁▁ mark\u0001\U0001f600  "), (2, " "), (3, "xy" * 500)], "doc_id long, text string")
    for rows in (documents, odd):
        back = decode_pieces(encode_pieces(rows, pieces), pieces).collect()
        assert [r.text for r in back] == [r.decoded for r in back]

    def cost(text):  # the best score of any cut, without a window
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[s] + pieces.scores[text[s:end]] for s in range(max(0, end - pieces.longest), end) if text[s:end] in pieces.scores))
        return best[-1]

    text = "▁" + "antidisestablishmentarianism" * 20
    score = {pieces.ids[piece]: value for piece, value in pieces.scores.items()}
    assert sum(score[i] for i in pieces.search(text)) == cost(text)


def test_many_words_are_cut_like_each_alone(documents):
    pieces = load_pieces(model_path())
    words = {"▁" + word for row in documents.collect() for word in (row.text or "").split()}
    # Made up: no word, characters outside the vocabulary, zeros at the end, and words around the longest that are searched together.
    words = [*words, "", "\ud800", "a\0b\0", "\U0001f600x", *("▁" + "ab" * n for n in range(14, 18))]
    assert pieces.search_words(words) == [list(pieces.search(word)) for word in words]
