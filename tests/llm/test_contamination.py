"""The questions in these tests are synthetic and do not come from any real benchmark."""

import random
import re

import pytest

from cohortlake.llm import queries
from cohortlake.llm.contamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_documents, random_text

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and buys {} pears. On the way home {} meets {} and gives away "
    "half of them. How many pears does {} still carry after {} {}?"
)
ITEM = QUESTION_TEMPLATE.format("Tom", 3, "miles", 12, "Tom", "Sara", "Tom", 3, "miles")
RENAMED_ITEM = QUESTION_TEMPLATE.format(
    "Priya", "4.5", "km", "twenty", "Priya", "Omar", "Priya", "4.5", "km"
)
INCONSISTENTLY_RENAMED_ITEM = QUESTION_TEMPLATE.format(
    "Ann", 1, "km", 2, "Bob", "Cy", "Dee", 9, "feet"
)
GERMAN_ITEM = (
    "Die große Straße führt über den Fluß und endet weit draußen am äußersten Waldrand."
)
NUMERIC_ITEM = "Add 17 29 41 53 67 79 83 97 101 113 127 131 149"
SHORT_ITEM = "Name the longest river of Atlantis"
ITEMS = [ITEM, GERMAN_ITEM, NUMERIC_ITEM, SHORT_ITEM, "Yes or no", "", None]


def make_benchmark(spark, texts=ITEMS):
    return make_documents(spark, texts).toDF("item_id", "text")


def embedded(passage):
    return f"{random_text(30, 1)} {passage} {random_text(30, 2)}"


@pytest.mark.parametrize("rules", [LeakRules(), LeakRules(block_bytes=150)])
def test_detects_only_copies_and_consistent_variants(spark, rules):
    passages = {
        ITEM: (0, False),
        ITEM.upper(): (0, False),
        re.sub(r"\W+", " | ", ITEM.lower()): (0, False),
        ITEM[:85]: (0, False),
        ITEM.replace("home", "back home"): (0, False),
        RENAMED_ITEM: (0, True),
        f"{RENAMED_ITEM} {ITEM}": (0, True),
        GERMAN_ITEM.upper(): (1, False),
        NUMERIC_ITEM: (2, False),
        SHORT_ITEM: (3, False),
        INCONSISTENTLY_RENAMED_ITEM: None,
        "Add 1 2 3 4 5 6 7 8 9 10 11 12 13": None,
        "to the market and buys 12 pears": None,
        "Yes or no": None,
    }
    docs = make_documents(spark, map(embedded, passages))
    result = collect_by_id(find_leaks(docs, make_benchmark(spark), rules))
    assert {
        doc_id: (row.item_id, row.reparameterised) for doc_id, row in result.items()
    } == {doc_id: leak for doc_id, leak in enumerate(passages.values()) if leak}
    assert result[5].coverage == 1 and result[3].coverage < 0.6
    assert embedded(RENAMED_ITEM)[
        result[5].start : result[5].end
    ] == RENAMED_ITEM.rstrip("?")


def test_multiword_name_or_number_fills_one_slot(spark):
    question = (
        "{0} owes {1} {2} coins, so {1} asks {0} for {3} pears and {0} pays {1} in kind"
    )
    title = "Quenya Rohan Gondor Mordor Shire Bree"
    items = [question.format("Tom Lee", "Sara", 12, 3), title]
    renamed = question.format("Omar", "Mary Ann O'Neil", "two hundred", "forty-one")
    inconsistent = "Al Bo owes Cy 1 coins, so Di Em asks Al Fa for 2 pears and Bo Al pays Gus in kind"
    passages = [
        renamed,
        inconsistent,
        f"Question {items[0]}",
        f"About {title} Again",
        "Al Bo Cy Di Em",
    ]
    result = collect_by_id(
        find_leaks(
            make_documents(spark, map(embedded, passages)), make_benchmark(spark, items)
        )
    )
    leaks = {
        doc_id: (row.item_id, row.coverage, row.reparameterised)
        for doc_id, row in result.items()
    }
    assert leaks == {0: (0, 1, True), 2: (0, 1, False), 3: (1, 1, False)}
    assert embedded(renamed)[result[0].start : result[0].end] == renamed


def test_detects_slot_heavy_copies_but_ignores_numeric_tables(spark):
    def number_sequence(start):
        return " ".join(map(str, range(start, start + 30)))

    question = "{} drives {} in {} hours and {} drives {} in {} hours. Who is faster?"
    items = [
        question.format("Tom", "60 miles", 2, "Ann", "90 miles", 3),
        f"Find the median of {number_sequence(100)}",
        f"{number_sequence(200)} has which mode?",
        NUMERIC_ITEM,
        "Al ran 1 km in 2 hours, Bo ran 3 km in 4 hours, Cy ran 5 km in 6 hours. Who won?",
    ]
    passages = {
        question.format("Raj", "80 km", 4, "Mia", "50 km", 5): (0, 18, True),
        question.format("Raj", "7 km", 7, "Raj", "7 feet", 7): None,
        f"Find the median of {number_sequence(300)}": (1, 34, True),
        f"{number_sequence(300)} has which mode?": (2, 33, True),
        f"Table of {number_sequence(300)} has": None,
        NUMERIC_ITEM.replace("17", "18"): (3, 12, False),
        items[4]: (4, 23, False),
    }
    result = collect_by_id(
        find_leaks(
            make_documents(spark, map(embedded, passages)), make_benchmark(spark, items)
        )
    )
    assert {
        doc_id: (row.item_id, row.matched_tokens, row.reparameterised)
        for doc_id, row in result.items()
    } == {doc_id: leak for doc_id, leak in enumerate(passages.values()) if leak}


def test_block_size_does_not_affect_results(spark):
    items = [
        "Mark sells ripe plums at noon",
        "Bill paints old boats in spring",
        "Tom feeds wild geese every winter",
        "please mark the right answer below",
        "they split the bill after dinner",
        "one red rose grew by the wall",
    ]
    copies = [
        f"{name} {item.split(' ', 1)[1]}"
        for item in items[:3]
        for name in ("Omar", "Rose")
    ]
    docs = make_documents(spark, map(embedded, copies))
    single_block_leaks, multi_block_leaks = (
        collect_by_id(find_leaks(docs, make_benchmark(spark, items), rules))
        for rules in (LeakRules(), LeakRules(block_bytes=70))
    )
    assert single_block_leaks and multi_block_leaks == single_block_leaks


def test_instruction_shared_by_many_items_is_not_a_leak(spark):
    instruction = random_text(16, 77)
    items = [f"{instruction} {random_text(40, 100 + number)}" for number in range(50)]
    items += [
        f"{instruction} what is {number} plus {number + 100}" for number in range(6)
    ]
    passages = [
        instruction,
        " ".join(items[3].split()[:18]),
        items[3].removeprefix(instruction),
        f"{instruction} what is 8 plus 9",
    ]
    result = find_leaks(
        make_documents(spark, map(embedded, passages)), make_benchmark(spark, items)
    ).collect()
    leaks = sorted((row.doc_id, row.item_id, row.coverage) for row in result)
    assert leaks == [(2, 3, 1), *((3, item_id, 1) for item_id in range(50, 56))]


def test_detects_renamed_copies_regardless_of_other_items_or_case(spark):
    question = (
        "{0} buys {2} pears and {1} buys {3} plums, so how many more has {1} than {0}?"
    )
    items = [
        question.format("Mark", "Bill", 3, 5),
        "please mark the total on the bill below",
        ITEM,
    ]
    passages = [question.format("Omar", "Priya", 4, 9), RENAMED_ITEM.lower()]
    result = collect_by_id(
        find_leaks(
            make_documents(spark, map(embedded, passages)), make_benchmark(spark, items)
        )
    )
    assert [(result[doc_id].item_id, result[doc_id].coverage) for doc_id in (0, 1)] == [
        (0, 1),
        (2, 1),
    ]


def test_very_short_item_matches_only_a_whole_line(spark):
    texts = [
        "first\n YES, or no? \nlast",
        "say yes or no",
        "yes or\nno",
        "2 + 2",
        "3 + 3",
    ]
    result = collect_by_id(
        find_leaks(
            make_documents(spark, texts), make_benchmark(spark, ["Yes or\nno", "2+2="])
        )
    )
    assert {doc_id: row.item_id for doc_id, row in result.items()} == {0: 0, 3: 1}


def test_leaks_in_generated_copies_match_regex_reference(spark):
    rng = random.Random(4)
    names = "Mark Bill Rose Omar Priya Wei Ana Will".split()
    slots = {"<A>": r"[A-Z]\w+", "<B>": r"[A-Z]\w+", "<X>": r"\d+", "<Y>": r"\d+"}
    vocabulary = [*corpus.random_words(60, 5), *map(str.lower, names)]
    templates = [rng.choices(vocabulary + [*slots] * 4, k=24) for _ in range(100)]

    def fill_slots(template):
        values = [*rng.sample(names, 2), *map(str, rng.sample(range(999), 2))]
        return " ".join(dict(zip(slots, values)).get(word, word) for word in template)

    def compile_pattern(template):
        def word_to_regex(index, word):
            if word not in slots:
                return word
            return (
                f"(?P{word}{slots[word]})"
                if template.index(word) == index
                else f"(?P={word[1]})"
            )

        return re.compile(
            " ".join(
                word_to_regex(*indexed_word) for indexed_word in enumerate(template)
            )
        )

    texts = [
        embedded(fill_slots(template))
        for template in templates + [words[::-1] for words in templates]
    ]
    result = find_leaks(
        make_documents(spark, texts), make_benchmark(spark, map(fill_slots, templates))
    ).collect()
    expected = {
        (doc_id, item_id)
        for item_id, pattern in enumerate(map(compile_pattern, templates))
        for doc_id, text in enumerate(texts)
        if pattern.search(text)
    }
    assert {(row.doc_id, row.item_id) for row in result} == expected and len(
        expected
    ) == 100


def test_handles_edge_case_rows(spark, either_join):
    rows = [
        (0, None),
        (1, ""),
        (2, f"{random_text(400_000, 1)} {ITEM}"),
        (3, ITEM),
        (3, ITEM),
    ]
    docs = corpus.with_colliding_columns(
        make_documents(spark, [*rows, (4, "😀\0" + "q" * 10**6), (None, ITEM)])
    )
    items = corpus.with_colliding_columns(
        make_benchmark(spark, [(1, ITEM), (1, ITEM), (None, ITEM)])
    )
    flagged = flag_contaminated(docs, items).orderBy("doc_id").collect()
    assert [(row.doc_id, row.contaminated, row.n_items) for row in flagged] == [
        (None, False, 0),
        (0, False, 0),
        (1, False, 0),
        (2, True, 2),
        (3, True, 2),
        (3, True, 2),
        (4, False, 0),
    ]
    clean_docs = drop_contaminated(docs, items)
    assert set(collect_by_id(clean_docs)) == {
        None,
        0,
        1,
        4,
    } and corpus.colliding_columns_unchanged(clean_docs)


def test_finds_no_leaks_when_either_table_is_empty(spark):
    assert find_leaks(make_documents(spark, []), make_benchmark(spark)).collect() == []
    assert (
        drop_contaminated(
            make_documents(spark, [ITEM]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_query_flags_same_documents_as_ngram_overlap(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"[^\W_]+", text.casefold())
        return {tuple(tokens[i : i + 13]) for i in range(len(tokens) - 12)}

    benchmark_ngrams = {
        ngram
        for _, text in corpus.query_sample_data("FROM benchmark")
        for ngram in extract_ngrams(text)
    }
    docs = corpus.query_sample_data("SELECT doc_id, text FROM documents")
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams) for doc_id, text in docs
    }
    result = queries.benchmark_contamination(spark, corpus.sample_folder()).collect()
    assert (
        any(expected.values())
        and {row.doc_id: row.contaminated for row in result} == expected
    )
