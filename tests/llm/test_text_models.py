"""Language identification, tokenising and licence notices."""

import os

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

import corpus_pipeline
from barcast.llm import language_id, licenses, subword
from barcast.llm.licenses import scan_licenses
from barcast.session import read_table

ODD = ["", " ", "  a", "a  ", "\n\n x\ty ", "   " * 20, "ab" * 300, "x▁y", "日本語 text", "😀é́", "\x00\x01", "1234.56", "a" * 99, " " * 17 + "the",
       "hello world", "  the  the   the    the", "ﬁ ß İ", "don't(stop)[now];", "   .", "▁▁▁t", "Ünïcödé wörds"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_reference_codec(spark, data_root, model):
    texts = ODD + [r.text for r in read_table(spark, f"{data_root}/sf0.001", "documents").select("text").limit(60).collect() if r.text]
    codec = sentencepiece.SentencePieceProcessor(model_file=model)
    with open(model, "rb") as file:
        own = subword.Transducer(file.read())
    for text in texts:
        ids = own.encode(text).tolist()
        assert ids == codec.encode(text), text[:80]
        assert own.decode(np.array(ids, np.int64)) == text.replace("▁", " "), text[:80]


def test_unigram_path_is_the_cheapest():
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.remove_extra_whitespaces = False
    for piece, score, kind in [("<unk>", 0, 2), ("▁a", -1, 1), ("b", -1, 1), ("▁ab", -2.5, 1), ("c", -1, 1), ("bc", -1.5, 1), ("▁", -3, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    own = subword.Transducer(proto.SerializeToString())
    assert own.encode("abc").tolist() == [1, 5] and own.encode("ab").tolist() == [1, 2] and own.encode("z").tolist() == [6, 0]


def test_encode_and_decode_tables(spark, model):
    rows = [(i, t, i) for i, t in enumerate([None, *ODD])]
    docs = spark.createDataFrame(rows, "id long, text string, token_ids long")
    back = subword.decode(subword.encode(docs, model), model, text_col="back").collect()
    assert len(back) == len(rows)
    assert all(r.back == (r.text or "").replace("▁", " ") for r in back)
    assert subword.encode(docs.limit(0), model).count() == 0


def test_languages_of_held_out_documents(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "text", "lang")
    trained = language_id.train(docs.where(~language_id.held_out("doc_id")))
    aside = language_id.identify(docs.where(language_id.held_out("doc_id")), trained).where("lang is not null and lang_pred <> 'und'").collect()
    assert len(aside) > 150
    assert np.mean([r.lang == r.lang_pred for r in aside]) > 0.97
    assert abs(np.mean([r.score for r in aside]) - np.mean([r.lang == r.lang_pred for r in aside])) < 0.05


def test_odd_rows_have_no_language(spark):
    rows = [(1, "der die das und", "de", 1), (2, "the and of that", "en", 1), (3, None, "de", 1), (4, "", None, 1), (5, "12 !?", "en", 1), (2, "the and of that", "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score long")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, language_id.train(docs)).collect()}
    assert found[1][0] == "de" and found[2][0] == "en" and found[3] == found[4] == found[5] == ("und", 0.0)
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(docs.limit(0))).collect()} == {"und"}


@pytest.mark.parametrize("label, expected", [(None, "und"), ("en", "en")])
def test_corpus_keeps_texts_with_or_without_labels(spark, label, expected):
    rows = [(1, "the and of that", label), (2, "日本語", None), (3, None, None), (4, "", None), (5, "12 !?", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {tuple(r) for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {(1, rows[0][1], expected), (2, rows[1][1], expected)}


def test_ngrams_of_pieces(monkeypatch):
    text = "Straße überall, " * 20
    whole = next(language_id.ngram_counts([text]))
    monkeypatch.setattr(language_id, "PIECE", 50)
    assert all((a == b).all() for a, b in zip(whole, next(language_id.ngram_counts([text]))))


def test_licenses(spark):
    rows = [("a/LICENSE", "Released under the MIT License.", 1), ("a/b/c/x.txt", "nothing here", 1), ("a/b/LICENSE.txt", "Licensed under CC BY-NC 4.0.", 1),
            ("a/y.txt", "text\nLicensed under the Apache License, Version 2.0.\nmore", 1), ("a/z.txt", None, 1), ("q/z.txt", "the license of the under", 1),
            (None, "", 1), ("COPYING", "", 1), ("a/z.txt", None, 1)]
    files = spark.createDataFrame(rows, "path string, text string, score long")
    got = [(r.path, r.license, r.found_in, r.from_directory) for r in scan_licenses(files).collect()]
    assert len(got) == len(rows) and got.count(("a/z.txt", "MIT", "directory", "a")) == 2
    assert {("a/b/c/x.txt", "CC-BY-NC-4.0", "directory", "a/b"), ("a/y.txt", "Apache-2.0", "notice", None), ("a/LICENSE", "MIT", "notice", None),
            ("q/z.txt", None, None, None), (None, None, None, None), ("COPYING", None, None, None)} <= set(got)
    assert scan_licenses(files.limit(0)).count() == 0


GPL_HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#"""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice."""


RUST_HEADER = """// Licensed under the Apache License, Version 2.0 <LICENSE-APACHE or
// http://www.apache.org/licenses/LICENSE-2.0> or the MIT license
// <LICENSE-MIT or http://opensource.org/licenses/MIT>, at your
// option."""


@pytest.mark.parametrize("text, expected", [
    (RUST_HEADER, "Apache-2.0 OR MIT"), (RUST_HEADER + " This file may not be copied, modified, or distributed\n// except according to those terms.", "Apache-2.0 OR MIT"),
    ("Licensed under the Apache License, Version 2.0 or the MIT license", "Apache-2.0 OR MIT"),
    ("Licensed under the MIT License and the\nBSD 3-Clause License.", "BSD-3-Clause AND MIT"),
    ("Licensed under the MIT License or the GNU General Public License, version 2 or later", "GPL-2.0-or-later OR MIT"),
    ("This file is not licensed under the MIT License.", None), ("This file is not licensed\nunder the MIT License.", None),
    ("GNU General Public License, version 2", "GPL-2.0"), ("CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"), ("Licensed under the GNU General Public License", None),
    (GPL_HEADER, "GPL-3.0-or-later"), (GPL_HEADER.replace("version 3", "version 2"), "GPL-2.0-or-later"),
    (GPL_HEADER.replace("GNU General", "GNU Affero\n# General"), "AGPL-3.0-or-later"),
    ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n" + GPL_HEADER, "GPL-3.0"),
    ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
     " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */", "MPL-2.0"),
    (BSD_TEXT, "BSD-2-Clause"), (BSD_TEXT + "\n3. Neither name may be used to endorse or promote products", "BSD-3-Clause"),
    ("/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */", "(GPL-2.0-only OR MIT)"),
    ("# SPDX-License-Identifier: MIT\n# SPDX-License-Identifier: Apache-2.0 OR ISC", "MIT AND (Apache-2.0 OR ISC)")])
def test_notices_of_similar_licenses(text, expected):
    matcher = licenses.NoticeMatcher(licenses.usual_notices(), {}, 1.0, licenses.THRESHOLD)
    assert (matcher.best(f"code\n{text}\ncode", False) or (0, None))[1] == expected


def test_every_usual_notice_names_its_license():
    notices = licenses.usual_notices()
    matcher = licenses.NoticeMatcher(notices, {}, 1.0, licenses.THRESHOLD)
    assert all(matcher.best(text.replace("…", "\n"), False)[1] == name for name, text in notices)
    own = licenses.NoticeMatcher([("Own", "Property of the makers of this library")], {}, 1.0, licenses.THRESHOLD)
    assert own.best("a\nproperty of the makers\nof this library", False) == (1.0, "Own")
