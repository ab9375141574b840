"""Tokenizing, packing, scoring, quality, sharding, URL and vector operators against plain versions."""

import fnmatch
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from marquee.llm import bpe, fertility, maxent, neighbours, packing, queries, sharding, url_filter
from tests.llm.rows import SCHEMA, documents


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_encoding_equals_the_public_tokenizer_and_decodes_back(spark):
    docs, path = documents(spark), vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in bpe.encode_documents(docs, path).collect():
        assert bytes(row["ids"]) == ids_bytes(tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids)
        assert row["decoded"] == texts[row["doc_id"]]


def test_long_words_equal_the_public_tokenizer_whichever_way_they_merge():
    path, rng = vocabulary("byte_bpe_50k.json"), np.random.default_rng(5)
    ours, public = bpe.ByteBpe(path), Tokenizer.from_file(path)
    assert ours.in_order
    # Made up for the test: unbroken runs of letters, among them runs of one letter of any length.
    words = ["".join(rng.choice(list("aabnetoi"), size)) for size in (1, 2, 3, 40, 41, 5000)] + ["a" * size for size in range(1, 40)]
    wanted = [np.array(public.encode(word, add_special_tokens=False).ids, "<u4").tobytes() for word in words]
    for together in (True, False):
        ours.in_order = together
        assert ours.merge([word.encode() for word in words]) == wanted
    ours.in_order = True
    million = "".join(rng.choice(list("etaoinshrdlu"), 1 << 20))
    assert ours.encode([million])[0] == np.array(public.encode(million, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_places_every_piece_without_gaps(spark):
    docs, path = documents(spark), vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = packing.pack_documents(docs, path, 256).collect()
    sequences = {}
    for r in rows:
        ids = [*tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 0][r["start"]:r["start"] + r["length"]]
        assert len(ids) == r["length"] and r["start"] == 256 * r["piece"] and bytes(r["ids"]) == ids_bytes(ids)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len({(r["doc_id"], r["piece"]) for r in rows}) == len(rows) - sum(r["doc_id"] == 6 for r in rows) // 2
    assert len(sequences) <= math.ceil(sum(r["length"] for r in rows) / 256) + 2


def test_packing_query_gives_the_ids_as_checksums(spark, tmp_path):
    spark.createDataFrame([(1, "Word, word.")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    ids = [*Tokenizer.from_file(vocabulary("word_bpe_49k.json")).encode("Word, word.", add_special_tokens=False).ids, 0]
    assert [tuple(r) for r in queries.pack_documents(spark, str(tmp_path)).collect()] == [(1, 0, 0, len(ids), zlib.crc32(ids_bytes(ids)), 0, 0)]


def test_word_ids_equal_the_public_tokenizer():
    words = packing.WordIds(vocabulary("word_bpe_49k.json"))
    texts = ["Word, WORD. word... it's A'S", "ÉCOLE, e\u0301a straße!!! ẞ", "İstanbul ΑΣ, 中文,abc ﬁ", "a<|startoftext|>b <|endoftext|>", ",,, x|y\t\r\nz", "", "  "]
    for caches in ("fresh", "filled", "overflowing"):
        if caches == "overflowing":
            words.words.limit = words.parts.limit = 0
        expected = [ids_bytes(e.ids) for e in words.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert words.encode(texts) == expected, caches
        texts = [*texts, f"New {caches}, words."]


def test_plan_is_close_to_the_lower_bound():
    rng = np.random.default_rng(3)
    counts = np.bincount(np.minimum(rng.lognormal(4.5, 1, 20000).astype(int) + 1, 512), minlength=513)
    plan = packing.plan_sequences(counts, 512)
    total = sum(counts[n] * n for n in range(513))
    last = max(sequence + (min([p[1] for p in plan if p[0] == length and p[1] > rank], default=counts[length]) - rank) for length, rank, sequence, _ in plan.tolist())
    assert last <= math.ceil(total / 512) * 1.002 + 1


def test_quality_counts_and_verdicts(spark):
    prose = ("The harbour was quiet when the first boats came back, their decks loaded with crates and wet rope. A woman in a yellow coat "
             "counted the catch aloud while her brother wrote numbers into a small notebook. Behind them, gulls argued over scraps, and the smell "
             "of coffee drifted from an open kitchen door. Nobody hurried; the market would not open before seven, and the tide still had two "
             "hours to turn.")
    noise = " ".join(f"{w}###" for w in ["a", "the", "of"] * 40)
    rows = [(1, prose), (2, noise), (3, None), (4, "one two\none two\n \n \n| x"), (5, "word " * 80)]
    got = {r["doc_id"]: r for r in fertility.score_quality(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary("piece_bpe_32k.model")).collect()}
    assert [got[i]["kept"] for i in range(1, 6)] == [True, False, False, False, False]
    assert (got[4]["n_words"], got[4]["word_chars"], got[4]["n_symbols"], got[4]["n_dup_lines"], got[4]["n_repeat_words"]) == (6, 14, 1, 1, 0)
    assert got[5]["n_repeat_words"] == 80 and got[3]["n_words"] == 0


# Invented for the test, as are the junk texts made from them.
PROSE = {
    "greek": "Το λιμάνι ήταν ήσυχο όταν γύρισαν οι πρώτες βάρκες, γεμάτες κιβώτια και βρεγμένα σχοινιά. Μια γυναίκα με κίτρινο παλτό μετρούσε δυνατά "
             "τα ψάρια, ενώ ο αδελφός της έγραφε αριθμούς σε ένα μικρό τετράδιο. Πίσω τους οι γλάροι μάλωναν για τα αποφάγια και η μυρωδιά του καφέ "
             "ερχόταν από μια ανοιχτή κουζίνα. Κανείς δεν βιαζόταν, γιατί η αγορά θα άνοιγε μετά τις επτά.",
    "cyrillic": "В гавани было тихо, когда вернулись первые лодки, полные ящиков и мокрых верёвок. Женщина в жёлтом пальто громко считала рыбу, а её брат "
                "записывал числа в маленькую тетрадь. За ними чайки спорили из-за остатков, и запах кофе шёл из открытой двери кухни. Никто не спешил, "
                "потому что рынок открывался только после семи, а до прилива оставалось ещё два часа. Старик чинил сеть и рассказывал детям о далёких островах.",
    "hebrew": "הנמל היה שקט כאשר חזרו הסירות הראשונות, מלאות בארגזים ובחבלים רטובים. אישה במעיל צהוב ספרה את הדגים בקול רם, ואחיה כתב מספרים במחברת קטנה. "
              "מאחוריהם רבו השחפים על השאריות, וריח של קפה הגיע מדלת פתוחה של מטבח. איש לא מיהר, כי השוק נפתח רק אחרי שבע, ועד הגאות נשארו עוד שעתיים. "
              "זקן אחד תיקן רשת וסיפר לילדים על איים רחוקים בים הגדול.",
    "arabic": "كان الميناء هادئا عندما عادت القوارب الأولى محملة بالصناديق والحبال المبللة. كانت امرأة ترتدي معطفا أصفر تعد الأسماك بصوت عال، بينما كتب أخوها "
              "الأرقام في دفتر صغير. وخلفهما تشاجرت النوارس على البقايا، وجاءت رائحة القهوة من باب مطبخ مفتوح. لم يكن أحد مستعجلا لأن السوق يفتح بعد السابعة، "
              "وكان رجل عجوز يصلح شبكة ويحكي للأطفال عن جزر بعيدة في البحر الكبير.",
    "devanagari": "जब पहली नावें लौटीं तब बंदरगाह शांत था और उनमें बक्से तथा गीली रस्सियाँ भरी थीं। पीले कोट वाली एक औरत ज़ोर से मछलियाँ गिन रही थी और उसका भाई छोटी "
                  "कॉपी में संख्या लिख रहा था। उनके पीछे पक्षी बचे हुए खाने पर झगड़ रहे थे और खुली रसोई से कॉफ़ी की खुशबू आ रही थी। किसी को जल्दी नहीं थी क्योंकि बाज़ार सात बजे के बाद खुलता है।",
}


def test_quality_bands_of_other_scripts(spark):
    rng, rows = random.Random(8), []
    for script, prose in PROSE.items():
        letters = [c for c in prose if c.isalpha()][:4]
        few = " ".join("".join(rng.choices(letters, k=6)) for _ in range(90))
        signs = " ".join("".join(chr(rng.randrange(0x2500, 0x2600)) for _ in range(6)) for _ in range(90))
        garbled = " ".join(w + "".join(chr(rng.randrange(0x12000, 0x12300)) for _ in range(len(w) // 2)) for w in prose.split())
        rows += [(f"{script} {kind}", text) for kind, text in (("prose", prose), ("few letters", few), ("signs", signs), ("garbled", garbled))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {rows[r["doc_id"]][0]: r for r in fertility.score_quality(docs, vocabulary("piece_bpe_32k.model")).collect()}
    assert not any(r["base_failed"] for r in got.values())
    assert {name for name, r in got.items() if r["kept"]} == {f"{script} prose" for script in PROSE}
    assert all(got[f"{script} prose"]["script"] == script for script in PROSE)


def test_repeated_words_equal_a_plain_count():
    rng = random.Random(4)
    for _ in range(200):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(14))]
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert fertility.repeated_words(words) == len(inside)


def test_shards_number_their_rows_and_grow_into_the_new_one(spark):
    docs = spark.range(5000).selectExpr("id doc_id", "if(id % 7 = 0, null, repeat('é', int(id % 5))) text", "id shard")
    rows = sharding.assign_shards(docs, 40).collect()
    slots = {}
    for r in rows:
        assert r["grown_shard"] in (r["shard"], 40)
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(slots) == 40 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 50 < sum(r["grown_shard"] == 40 for r in rows) < 220
    grown = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, 41).collect()}
    assert all(grown[r["doc_id"]] == r["grown_shard"] for r in rows)


def test_weights_of_shards_set_their_share_and_move_documents_only_where_they_change(spark):
    docs = spark.range(20000).selectExpr("id doc_id", "'' text")
    before, after = ({r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, 40, weights=w).collect()} for w in (None, {7: 4}))
    # Shards 5 to 9 share a rack, and 0 to 19 a region.
    moved = [(before[i], after[i]) for i in before if before[i] != after[i]]
    assert moved and all(new < 20 for _, new in moved)
    assert 1500 < sum(shard == 7 for shard in after.values()) < 2250 and sum(shard == 7 for shard in before.values()) < 650


def test_wildcards_equal_plain_matching():
    rng = random.Random(5)
    rules = tuple(url_filter.Rule("".join(rng.choice(["a", "b", ".", "**"]) for _ in range(rng.randrange(1, 30))), "block") for _ in range(20))
    texts = ["".join(rng.choice("ab./") for _ in range(rng.randrange(40))) for _ in range(300)]
    found = url_filter.Automaton(rules).matches(texts)
    for text, row in zip(texts, found):
        assert row.tolist() == [fnmatch.fnmatchcase(text, r.pattern) for r in rules]


def test_site_rules(spark):
    rules = (url_filter.site_rule("org", "/", "allow"), url_filter.site_rule("example.org", "/es/", "block"), *url_filter.UNWANTED)
    urls = ["http://Example.ORG/es/1?x", "https://m.example.org/ES/", "http://badexample.org/es/", "http://x.net/a.org/es/", "http://casino-win.net/", None, "no scheme", "http://org"]
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()]
    assert got == [("example.org", "/es/1", "example.org/es/", "block"), ("m.example.org", "/ES/", "org/", "allow"), ("badexample.org", "/es/", "org/", "allow"),
                   ("x.net", "/a.org/es/", None, "allow"), ("casino-win.net", "/", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("org", "", None, "allow")]


def test_unwanted_hosts(spark):
    blocked = ["http://casino-win.net", "http://casino-win.net?x=1", "https://www.free-bets.com/a/b", "http://cheap-pills.org/", "http://ads.example.com:80/x",
               "http://spam-farm.net#top", "http://site.xxx", "http://my.poker-room.de/", "http://adult-dating.net/", "http://betting-tips.com/", "http://cheap-meds.biz"]
    allowed = ["http://alphabet.com/", "http://downloads.example.com/", "http://roadservice.com", "http://specialist.org/bets/ads", "http://sussex.ac.uk/?casino", "http://spills.net/",
               "http://adultliteracy.org/", "http://adult-education.org/", "http://abetting.com/", "http://meds.harvard.edu/", "http://affiliates.mozilla.org/"]
    rows = spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id long, url string")
    got = [r["verdict"] for r in url_filter.judge_urls(rows, url_filter.UNWANTED).orderBy("page_id").collect()]
    assert got == ["block"] * len(blocked) + ["allow"] * len(allowed)


def test_neighbours_without_enough_rows_in_their_buckets(spark):
    rng = np.random.default_rng(10)
    few = [np.eye(8)[0], -np.eye(8)[0], np.eye(8)[1], -np.eye(8)[1]]
    cluster = [np.eye(16)[0] + 0.001 * rng.standard_normal(16) for _ in range(300)] + [-np.eye(16)[0]]
    for vectors, queries in ((few, range(4)), (cluster, [300])):
        x = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
        index = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        rows = neighbours.search(index, index.where(index.vec_id.isin(list(queries)))).collect()
        for q in queries:
            near = x @ x[q]
            near[q] = -2
            want = np.lexsort((np.arange(len(x)), -near))[:min(5, len(x) - 1)].tolist()
            assert [r["vec_id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["query_id"] == q] == want


def test_neighbours_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = [v.tolist() for v in rng.standard_normal((600, 16))]
    vectors[40:50] = [vectors[40]] * 10
    rows = [(i, v) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 16), (1002, [None] * 16), (1003, [float("nan")] * 16), (1004, [1.0])]
    index = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.search(index, index.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 20):
        near = np.round(x @ x[q], 12)
        near[q] = -2
        hits += len(set(np.lexsort((np.arange(600), -near))[:5].tolist()) & set(got[q]))
    assert hits >= 0.9 * 150 and got[40] == [41, 42, 43, 44, 45] and set(got) <= set(range(600))


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    rng = random.Random(7)
    # Two invented languages with endings of their own: the words before tell which one goes on.
    kinds = [[f"{a}{b}" for a in ("ka", "lo", "mi", "re") for b in end] for end in (("tion", "ing", "ed"), ("heit", "ung", "lich"))]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(kinds[i % 2]) for _ in range(80))) for i in range(400)] + [(900, None)], "doc_id long, text string")
    rows = maxent.score_documents(docs).collect()
    held = [r for r in rows if r["held_out"]]
    assert 15 < len(held) < 80 and sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 0.1 * sum(r["n_tokens"] for r in held)
    counts = Counter()
    for r in docs.collect():
        if zlib.crc32(str(r["doc_id"]).encode()) % 10:
            counts.update([*(r["text"] or "").lower().split(), "\n"])
    total, words = sum(counts.values()), len(counts)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in rows:
        own = [*texts[r["doc_id"]].lower().split(), "\n"]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (words + 1))) for w in own)
        assert (r["n_tokens"], r["train_tokens"]) == (len(own), total) and math.isclose(r["base_score"], base, rel_tol=1e-9)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(empty, vocabulary("word_bpe_49k.json")).count() == 0
    assert bpe.encode_documents(empty, vocabulary("byte_bpe_50k.json")).count() == 0
    assert fertility.score_quality(empty, vocabulary("piece_bpe_32k.model")).count() == 0
    assert sharding.assign_shards(empty).count() == 0 and maxent.score_documents(empty).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.search(vectors, vectors).count() == 0
