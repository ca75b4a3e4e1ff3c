"""Test PII detection against reference regexes, and the masking of identifying terms.

All addresses, numbers and names in these tests are fictitious.
"""

import math
import random
import re
from collections import defaultdict

import regex
from pyspark.sql import functions as F

from telemark.llm.personal_data import find_pii_mentions
from telemark.llm.sanitisation import sanitise
from tests.llm.support import (
    collect_by_id,
    documents,
    make_random_text,
    load_shared_texts,
    with_edge_case_rows,
)


def _digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _is_card_number(value: str) -> bool:
    digits = _digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(_digits(value)) <= 15,
    ),
}


def plain_spans(text: str) -> list[tuple]:
    """Return the (kind, start, end) PII spans matched by the reference rules, grouped by kind."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def reference_sanitise(texts: dict[int, str]) -> dict[int, str]:
    """Return masked text for each document with PII, using brute-force entity-term PMI scoring."""
    word_matches = {
        doc_id: list(regex.finditer(r"[\p{L}\p{M}\p{N}]+", text))
        for doc_id, text in texts.items()
    }
    docs_by_term = defaultdict(set)
    docs_by_entity = defaultdict(set)
    for doc_id, text in texts.items():
        for word in {word[0].lower() for word in word_matches[doc_id]}:
            docs_by_term[word].add(doc_id)
            docs_by_term[word[0] + "*"].add(doc_id)
        for kind, start, end in plain_spans(text):
            value = text[start:end].lower()
            docs_by_entity[
                kind, value if kind in ("email", "ip") else tuple(_digits(value))
            ].add(doc_id)

    def is_identifying(term: str, entity_doc_sets: list[set[int]]) -> bool:
        return any(
            math.log(
                len(doc_ids & docs_by_term[term])
                * len(texts)
                / len(doc_ids)
                / len(docs_by_term[term])
            )
            >= 0.9 * math.log(len(texts) / len(doc_ids))
            > 0
            for doc_ids in entity_doc_sets
        )

    masked_texts = {}
    for doc_id in set().union(*docs_by_entity.values()):
        text, entity_doc_sets = texts[doc_id], [
            doc_ids for doc_ids in docs_by_entity.values() if doc_id in doc_ids
        ]
        spans = [
            (start, end, f"[{kind.upper()}]") for kind, start, end in plain_spans(text)
        ]
        for word in word_matches[doc_id]:
            if is_identifying(word[0].lower(), entity_doc_sets):
                initial = word[0].lower()[0] + "*"
                spans.append(
                    (
                        *word.span(),
                        "" if is_identifying(initial, entity_doc_sets) else initial,
                    )
                )
        parts, position = [], 0
        for start, end, replacement in sorted(spans, key=lambda span: span[0]):
            if end > position:
                parts += [text[position:start], replacement]
                position = end
        masked_texts[doc_id] = "".join(parts) + text[position:]
    return masked_texts


def _detect_spans(texts: list[str]) -> list[list[tuple]]:
    rows = collect_by_id(
        documents(enumerate(texts)).select(
            "doc_id", find_pii_mentions(F.col("text")).alias("all")
        )
    )
    return [[span[:3] for span in rows[doc_id].all] for doc_id in range(len(texts))]


def test_pii_mentions_match_reference_regexes():
    fragments = [
        "a",
        "@",
        ".",
        "+",
        "-",
        " ",
        "_",
        "😀",
        "\n",
        "(",
        "1",
        "25",
        "256",
        "0",
        "x@y.z",
        "1.2",
        "10.0.0.1",
        "000000000000001",
        "4111 1111 1111 1111",
        "+1 (202) 555-0143",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)]
    texts += load_shared_texts("sf0.001").values()
    assert _detect_spans(texts) == list(map(plain_spans, texts))


def test_long_repetitive_input_does_not_overflow_or_hang():
    size = 300_000
    email_list = " ".join(f"u{number}@mail.example" for number in range(20_000))
    actual = _detect_spans(
        [
            "7" * size + ".",
            "a" * size + "@",
            "a@b" + ".c" * size,
            "+1" + " " * size,
            email_list,
        ]
    )
    assert actual[:4] == [[], [], [("email", 0, 3 + 2 * size)], []]
    assert actual[4] == plain_spans(email_list)


def test_identifying_terms_are_generalised_or_removed():
    filler = "the " * 100
    docs, _ = with_edge_case_rows(
        [
            f"\ufeffWrite to Thornwick Quell at tq@mail.example. {filler}THORNWICK agrees.",
            "Ask the Quell, Thornwick (TQ@mail.example)",
            "Solitary writes from 10.0.0.1",
            "+1 2025550143@mail.example then",
            *(
                f"Write to the others at once, or ask {make_random_text(5, seed)}"
                for seed in range(30)
            ),
        ]
    )
    actual = collect_by_id(sanitise(docs))
    assert {doc_id: row.text for doc_id, row in actual.items()} == {
        0: f"\ufeffWrite to t*  at [EMAIL]. {filler}t* a*.",
        1: "Ask the , t* ([EMAIL])",
        2: "s* w*  [IP]",
        3: "[PHONE][EMAIL] t*",
    }
    assert [span[:3] for span in actual[1].spans] == [
        ("term", 8, 13),
        ("term", 15, 24),
        ("email", 26, 41),
    ]


def test_masks_high_frequency_entity_in_every_document():
    pii_texts = [f"the Zorblatt desk: 10.9.8.7 case{number}" for number in range(300)]
    docs = documents(enumerate(pii_texts + ["the zoo desk, in any case"] * 600))
    actual = {doc_id: row.text for doc_id, row in collect_by_id(sanitise(docs)).items()}
    assert actual == dict.fromkeys(range(300), "the z* desk: [IP] c*")


def test_fully_masks_long_contact_list_and_its_duplicate():
    contact_list = " ".join(
        f"name{number} u{number}@mail.example" for number in range(3000)
    )
    actual = collect_by_id(
        sanitise(documents(enumerate([contact_list, contact_list, *["n u m e"] * 20])))
    )
    assert {row.text for row in actual.values()} == {" ".join(["n* [EMAIL]"] * 3000)}


def test_masks_name_regardless_of_distance_from_email():
    gaps = ["the "] * 4 + ["the " * 100] * 6
    pii_texts = [f"Quell {gap}tq@mail.example" for gap in gaps]
    actual = collect_by_id(
        sanitise(documents(enumerate(pii_texts + ["the quay"] * 90)))
    )
    assert {doc_id: row.text for doc_id, row in actual.items()} == {
        doc_id: f"q* {gap}[EMAIL]" for doc_id, gap in enumerate(gaps)
    }


def test_masking_matches_brute_force_pmi_scoring():
    texts = load_shared_texts("sf0.01") | {-1: "Thornwick Quellby at tq@mail.example"}
    actual = {
        doc_id: row.text
        for doc_id, row in collect_by_id(sanitise(documents(texts.items()))).items()
    }
    assert actual[-1] == "t* q* at [EMAIL]"
    assert actual == reference_sanitise(texts)
