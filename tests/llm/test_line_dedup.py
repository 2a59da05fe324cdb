import re
from functools import cache
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outskirts.errors import ConfigurationError
from outskirts.llm.buckets import BlockLimit
from outskirts.llm.edit_distance import is_within_edit_distance
from outskirts.llm.line_dedup import (
    LineRule,
    drop_duplicate_lines,
    find_duplicate_lines,
)
from outskirts.llm.queries import documents_without_repeated_lines
from tests.brute_force import read
from tests.llm.made_up import (
    documents,
    find_connected_components,
    with_replaced_words,
    words,
)
from tests.toy import collect_sorted_tuples


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_item != right_item),
                )
            )
    return row[-1]


def edited(random, line, edits):
    for _ in range(edits):
        pos = random.randrange(len(line))
        line = line[:pos] + random.choice(["", "é", "😀" + line[pos]]) + line[pos + 1 :]
    return line


def reworded(random, line, edits):
    tokens = line.split(" ")
    for _ in range(edits):
        pos = random.randrange(len(tokens))
        tokens[pos : pos + 1] = random.choice(
            [[], ["replacement"], ["addition", tokens[pos]]]
        )
    return " ".join(tokens)


def respaced(random, line, edits):
    for _ in range(edits):
        pos = random.choice(
            [pos for pos, character in enumerate(line) if character == " "]
        )
        line = line[:pos] + line[pos + 1 :]
    return line


@cache
def spaced_words(line):
    return re.findall(r"\S+\s*", line + " ")


def is_near_duplicate(left, right, rule):
    word_lists = spaced_words(left), spaced_words(right)
    max_word_edits = rule.word_edits(min(map(len, word_lists)))
    return is_within_edit_distance(left, right, rule.max_edits) or (
        max_word_edits
        and is_within_edit_distance(*word_lists, max_word_edits)
        and is_within_edit_distance(left, right, max_word_edits * rule.word_length)
    )


def brute_force(rows, rule):
    lines = {
        (doc_id, line_no): line.strip(" \t\r")
        for doc_id, text in rows
        for line_no, line in enumerate((text or "").split("\n"))
        if doc_id is not None and line.strip(" \t\r")
    }
    edges = [
        (left_key, right_key)
        for (left_key, left), (right_key, right) in combinations(lines.items(), 2)
        if left == right
        or (
            min(len(left), len(right)) >= rule.min_length
            and is_near_duplicate(left, right, rule)
        )
    ]
    return sorted(
        (*line_key, root)
        for line_key, root in find_connected_components(lines, edges).items()
        if line_key != root
    )


@settings(max_examples=1500, deadline=None)
@given(st.text("ab😀", max_size=14), st.text("ab😀", max_size=14), st.integers(0, 5))
def test_banded_edit_distance_matches_full_matrix(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )
    left_tokens = left.split("a")
    right_tokens = right.split("a")
    assert is_within_edit_distance(left_tokens, right_tokens, max_edits) == (
        edit_distance(left_tokens, right_tokens) <= max_edits
    )


def test_banded_edit_distance_on_long_lines():
    rng = Random(1)
    for _ in range(100):
        line = "".join(rng.choices("ab", k=90))
        edited_line = edited(rng, line, rng.randint(2, 5))
        assert is_within_edit_distance(line, edited_line, 3) == (
            edit_distance(line, edited_line) <= 3
        )


@pytest.mark.parametrize(
    ("rule", "limit"),
    [(LineRule(), BlockLimit()), (LineRule(2, 16), BlockLimit(8, crowd=2))],
)
def test_duplicates_match_brute_force(spark, rule, limit):
    rng, lines = Random(2), []
    for length in [*range(12, 140), *range(12, 140), 255, 256, 257, 40_000]:
        line = "_".join(words(rng, length))[:length]
        lines += [
            line,
            edited(rng, line, rule.max_edits),
            edited(rng, line, rule.max_edits + 2),
        ]
    lines += [
        f"You are reading page {number**3} of this fine web site"
        for number in range(10, 60)
    ]
    lines += [
        f"This article was written for us by {'_'.join(words(rng, 9))[:12]}"
        for _ in range(60)
    ]
    lines += ["a" * length for length in (15, 17, 39, 41, 44, 50)] + [
        "Home",
        " Home\r",
        "",
        " ",
    ] * 80
    rng.shuffle(lines)
    rows = [
        (start, "\n".join(lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ]
    rows += [rows[3], (None, rows[4][1]), (-1, None), (-2, "")]
    assert collect_sorted_tuples(
        find_duplicate_lines(documents(spark, rows), rule, limit)
    ) == brute_force(rows, rule)


def test_word_edit_limit_grows_with_line_length(spark):
    rng, rows, expected = Random(3), [], []
    for n_words, max_word_edits in [
        (19, 0),
        (20, 1),
        (39, 1),
        (40, 2),
        (80, 3),
        (160, 4),
        (700, 6),
    ]:
        for n_replaced in (max_word_edits, max_word_edits + 1):
            line = " ".join(words(rng, n_words))
            expected += [(len(rows), 1)] * (n_replaced == max_word_edits)
            rows.append(
                (len(rows), f"{line}\n{with_replaced_words(rng, line, n_replaced)}")
            )
    prefix = " ".join(words(rng, 30))
    rows.append((len(rows), f"{prefix} {'x' * 200}\n{prefix} {'y' * 200}"))
    assert (
        collect_sorted_tuples(
            find_duplicate_lines(documents(spark, rows)), "doc_id", "line_no"
        )
        == expected
    )


@pytest.mark.parametrize("limit", [BlockLimit(), BlockLimit(8, crowd=2)])
def test_reworded_duplicates_match_brute_force(spark, limit):
    rng, rule, lines = Random(4), LineRule(), []
    for n_words in [*range(17, 85), *range(157, 166), *range(318, 326)]:
        max_word_edits = rule.word_edits(n_words)
        for mutate, edits in [
            (reworded, max_word_edits),
            (reworded, max_word_edits + 1),
            (edited, 3),
            (respaced, 3),
        ]:
            line = " ".join(words(rng, n_words))
            lines += [line, mutate(rng, line, edits)]
    template = " ".join(words(rng, 30))
    for line in [" ".join([template, *words(rng, 15)]) for _ in range(40)]:
        lines += [line, reworded(rng, line, 2)]
    rows = list(enumerate(rng.sample(lines, len(lines))))
    assert collect_sorted_tuples(
        find_duplicate_lines(documents(spark, rows), rule, limit)
    ) == brute_force(rows, rule)


def test_drops_only_later_occurrences_of_duplicate_lines(spark):
    boilerplate = "All the content of this site is made up for a test."
    rows = [
        (1, f"First\n\n{boilerplate}\nFirst"),
        (2, f"{boilerplate[:-1]}!\nFirs\n\n  Last \n"),
        (3, f"First\n \n{boilerplate}"),
        *((4, None), (5, ""), (6, " \n"), (None, "Orphan")),
    ]
    docs_df = documents(spark, [*rows, rows[1]])
    deduped_df = drop_duplicate_lines(docs_df, count_as="removed")
    assert deduped_df.columns == [*docs_df.columns, "removed"]
    assert collect_sorted_tuples(
        deduped_df.filter("line = 'extra'"), "doc_id", "text", "removed"
    ) == [
        (1, f"First\n\n{boilerplate}", 1),
        (2, "Firs\n\n  Last \n", 1),
        *((3, "", 2), (4, None, 0), (5, "", 0), (6, " \n", 0)),
    ]


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read(sample_dir, "documents")]
    duplicate_keys = {
        (doc_id, line_no) for doc_id, line_no, _ in brute_force(rows, LineRule())
    }
    assert collect_sorted_tuples(
        documents_without_repeated_lines(spark, sample_dir), "doc_id", "text"
    ) == sorted(
        (
            doc_id,
            "\n".join(
                line
                for line_no, line in enumerate(text.split("\n"))
                if (doc_id, line_no) not in duplicate_keys
            ),
        )
        for doc_id, text in rows
    )


def test_empty_input(spark):
    assert drop_duplicate_lines(documents(spark, [])).isEmpty()


def test_rejects_rule_with_too_short_segments():
    with pytest.raises(ConfigurationError):
        LineRule(max_edits=3, min_length=10)
