from __future__ import annotations

import random
import time
from itertools import combinations

import xxhash

from made_documents import make_documents, prose
from tarmac.llm.license_scan import HEADERS, NOTICES, Template, _increasing, align, find_notices, license_texts, scan_licenses
from tarmac.llm.repeated_passages import chosen_spans, remove_repeats, units


def test_pasted_passages_go_from_later_documents(spark):
    passage, common = prose(1, 64), "Read more here."
    texts = [f"{prose(2, 50)} {common} {passage} {prose(3, 30)}", f"{prose(4, 41)} {passage} {prose(5, 48)}\n{common}",
             f"{prose(6, 90)}\n{common}", f"{prose(7, 20)}\n{passage.upper()}"]
    rows = {r.doc.doc_id: r for r in remove_repeats(make_documents(spark, texts)).collect()}
    assert [rows[i].text for i in (0, 2)] == [texts[0], prose(6, 90) + "\n"] and not rows[0].removed
    assert passage not in rows[1].text and prose(4, 41) in rows[1].text and prose(5, 48) in rows[1].text
    for i, row in rows.items():
        kept, at = "", 0
        for span in row.removed:
            kept += texts[i][at:span.start]
            at = span.end
        assert kept + texts[i][at:] == row.text


def test_passages_in_running_text_are_found_wherever_they_stand(spark):
    draw = random.Random(5)
    texts, passages = [], []
    for i in range(150):
        words = prose(1000 + i, 400).split()
        at, size = draw.randrange(300), draw.randint(51, 60)
        passages.append(words[at:at + size])
        around = prose(5000 + i, 200).split()
        to = draw.randrange(200)
        texts.append((" ".join(words), " ".join(around[:to] + passages[-1] + around[to:]), " ".join(around)))
    for change in (str, str.lower):
        docs = make_documents(spark, [change(t[0]) for t in texts] + [change(t[1]) for t in texts])
        rows = {r.doc.doc_id: r.text for r in remove_repeats(docs).collect()}
        for i, (source, _, around) in enumerate(texts):
            assert rows[i] == change(source)
            left = len(rows[150 + i].split()) - len(around.split())
            assert 0 <= left <= len(passages[i]) - 25


def test_chosen_spans_are_the_least_of_each_window():
    draw = random.Random(9)
    for size in (1, 2, 3, 6, 25):
        for vocabulary in ("ab", [f"w{i}" for i in range(500)]):
            words = draw.choices(vocabulary, k=90)
            digests = []
            for i in range(len(words) - size + 1):
                digest = 0
                for word in words[i:i + size]:
                    digest = (digest * 0x9E3779B97F4A7C15 + xxhash.xxh64_intdigest(word)) % 2**64
                digests.append((digest ^ digest >> 32) * 0x9E3779B97F4A7C15 % 2**64)
            width = min(size, len(digests))
            # of equal upper halves the last counts
            want = sorted({min(range(i, i + width), key=lambda j: (digests[j] >> 32, -j)) for i in range(len(digests) - width + 1)})
            firsts, found = chosen_spans(" ".join(words), size)
            assert firsts == want and [d % 2**64 for d in found] == [digests[i] for i in want]


def test_units_end_at_capitals_sentences_and_lines():
    text = "one Two THREE four. five\tSix\n\n七。八 Ünder A1 b? c!D"
    parts = ["one ", "Two THREE four. ", "five\t", "Six\n", "\n", "七。", "八 ", "Ünder ", "A1 b? ", "c!D"]
    assert [text[a:b] for a, b, *_ in units(text)] == parts


def test_only_the_earliest_copy_of_a_line_stays(spark):
    line = "Share this page."
    texts = [f"{prose(1, 30)}\n{line}\n{prose(2, 30)}", f"{prose(3, 30)}\n{line}\n{prose(4, 30)}\n{line}",
             f"{prose(5, 30)} {line} {prose(6, 30)}", line, f"{prose(7, 9)}\n\n{line.upper()}\n\n{prose(8, 9)}"]
    rows = {r.doc.doc_id: r.text for r in remove_repeats(make_documents(spark, texts)).collect()}
    assert [rows[i] for i in range(5)] == [
        texts[0], f"{prose(3, 30)}\n{prose(4, 30)}\n", texts[2], "", f"{prose(7, 9)}\n\n\n{prose(8, 9)}"]


def test_short_lines_go_as_a_plain_search_finds_them(spark):
    # too few words for passages, so that only lines can repeat
    draw = random.Random(11)
    styles = [str, str.upper, lambda x: f"  {x}.", lambda x: x.replace(" ", " \t ") + " !", str.title]
    texts = []
    for _ in range(200):
        lines = [" ".join(draw.choices(["ka", "lo", "mi"], k=draw.randint(0, 4))) for _ in range(draw.randint(1, 5))]
        texts.append("\n".join(draw.choice(styles)(x) if x else x for x in lines))
    seen, want = set(), []
    for text in texts:
        kept = ""
        for line in text.splitlines(keepends=True):
            words = " ".join(line.lower().split()).strip(" .!")
            if not words or words not in seen:
                kept += line
            seen.add(words)
        want.append(kept)
    rows = {r.doc.doc_id: r.text for r in remove_repeats(make_documents(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == want


def test_repeats_of_odd_documents(odd_documents, no_documents):
    rows = remove_repeats(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    text = {r.doc.doc_id: r.text for r in rows}
    assert text[0] is None and text[1] == "" and text[5] == prose(2, 300) and text[6] == ""
    assert text[10] == prose(3, 80)
    assert len(text[None]) < 1000
    assert remove_repeats(no_documents).count() == 0


def test_alignment_is_common_and_ascending():
    a, b = "the a of b the c".split(), "x the a q b of the c y".split()
    matches = align(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    assert all(x < y for one, two in zip(matches, matches[1:]) for x, y in zip(one, two))
    assert len(matches) == 5 and align([], b) == align(a, []) == []


def test_longest_ascending_run_matches_brute_force():
    draw = random.Random(3)
    for size in range(9):
        for _ in range(20):
            pairs = list(enumerate(draw.sample(range(20), size)))
            runs = [run for n in range(size + 1) for run in combinations(pairs, n) if all(a[1] < b[1] for a, b in zip(run, run[1:]))]
            found = _increasing(pairs)
            assert tuple(found) in runs and len(found) == max(map(len, runs))


def test_edited_texts_are_found_at_their_coverage():
    """Words of a licence text are dropped and added at random, up to what still counts as a match."""
    draw = random.Random(8)
    for name, text in [("MIT", license_texts()["MIT"]), ("Apache-2.0", HEADERS["Apache-2.0"]), ("GPL-3.0", HEADERS["GPL-3.0"])]:
        template = Template(name, text)
        for dropped, added in ((0.0, 0.0), (0.1, 0.0), (0.15, 0.1), (0.3, 0.0)):
            words, kept = [], 0
            for i in range(0, len(template.words), 20):
                block = template.words[i:i + 20]
                left = sorted(draw.sample(range(len(block)), round(len(block) * (1 - dropped))))
                kept += len(left)
                words += [w for k in left for w in [block[k], *["zz"] * (draw.random() < added)]]
            found = list(find_notices(f"{prose(1, 100)} {' '.join(words)} {prose(2, 100)}", [template], 0.8))
            assert len(found) == (dropped < 0.2)
            assert all(abs(f[1] - kept / len(template.words)) < 0.05 for f in found)


def test_long_licence_texts_take_little_time():
    templates = [Template(name, text) for source in (NOTICES, HEADERS, license_texts()) for name, text in source.items()]
    gpl = license_texts()["GPL-3.0"]
    shuffled = gpl.split() * 4
    random.Random(1).shuffle(shuffled)
    for text, count in ((gpl * 5, 5), (" ".join(shuffled), 0)):
        begun = time.process_time()
        found = [f for f in find_notices(text, templates, 0.8) if f[0] == "GPL-3.0" and f[3] - f[2] > 30_000]
        assert len(found) == count and time.process_time() - begun < 2


def test_notices_are_found_where_they_stand(spark, odd_documents, no_documents):
    mit, bsd = NOTICES["MIT"], NOTICES["BSD-3-Clause"]
    texts = [f"{prose(1, 3000)}\n{mit}.\n{prose(2, 40)}", f"{mit}. {mit}.", bsd.replace("source and binary", "any"),
             "the license is under the house", bsd.replace("conditions", "many strange conditions").upper(),
             "Licensed under CC BY-SA 4.0"]
    rows = scan_licenses(make_documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [
        (0, "MIT"), (1, "MIT"), (1, "MIT"), (2, "BSD-3-Clause"), (4, "BSD-3-Clause"), (5, "CC-BY-SA-4.0")]
    assert all(texts[r.doc_id][r.start:r.end] == mit for r in rows if r.license == "MIT")
    assert scan_licenses(odd_documents).count() == scan_licenses(no_documents).count() == 0


def test_full_texts_and_headers_are_found_for_any_holder(spark):
    # the holder is made up
    known = [*license_texts().items(), *HEADERS.items()]
    texts = [f"{prose(i, 60)}\nCopyright (c) 2031 Example Holder and others\n"
             + text.replace("<copyright holders>", "Example Holder").replace("The Regents of the University of California", "Example Holder")
             + f"\n{prose(i + 100, 60)}" for i, (_, text) in enumerate(known)]
    rows = scan_licenses(make_documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [(i, name) for i, (name, _) in enumerate(known)]


def test_notices_are_found_with_words_inserted_at_several_points(spark):
    notice = "This work is hereby licensed under the standard GNU General Public software License, version 3"
    texts = [notice, f"{prose(1, 50)} {notice}. {prose(2, 50)} {notice}. {NOTICES['GPL-3.0']}."]
    rows = scan_licenses(make_documents(spark, texts)).collect()
    assert sorted((r.doc_id, texts[r.doc_id][r.start:r.end]) for r in rows) == [
        (0, notice), (1, notice), (1, notice), (1, NOTICES["GPL-3.0"])]
    assert {r.license for r in rows} == {"GPL-3.0"}
