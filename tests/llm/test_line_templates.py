import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

from tallyworks.llm.line_templates import (
    TemplateTree,
    find_recurring_lines,
    remove_recurring_lines,
)
from tallyworks.llm.queries import without_recurring_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    MULTI_PARTITION_SETTINGS,
    make_documents,
    generate_words,
    text,
    with_placeholder_columns,
    words,
)
from tests.support import settings, values


def remove_templates_brute_force(
    texts: dict, tree: TemplateTree = TemplateTree()
) -> list[tuple]:
    prefix_len = tree.leading_tokens

    def mask_variables(line: str) -> tuple:
        return tuple(
            "<*>" if re.search("[0-9@]|://", word) else word for word in words(line)
        )

    def get_token_keys(tokens: tuple) -> list[tuple]:
        return [
            (len(tokens), tokens[:prefix_len], *indexed_token)
            for indexed_token in enumerate(tokens[prefix_len:])
        ]

    def infer_template(tokens: tuple) -> tuple:
        counts = [support[key] for key in get_token_keys(tokens)]
        min_matches = math.ceil(Fraction(str(tree.similarity)) * len(counts))
        template_support = sorted(counts)[-min_matches] if counts else 0
        if template_support < tree.min_documents:
            return tokens
        min_support = max(tree.min_documents, template_support / 2)
        suffix = (
            token if n >= min_support else "<*>"
            for token, n in zip(tokens[prefix_len:], counts)
        )
        return (*tokens[:prefix_len], *suffix)

    def is_recurring(line: str) -> bool:
        template = infer_template(mask_variables(line))
        return (
            bool(set(template) - {"<*>"})
            and len(doc_ids_by_template[template]) >= tree.min_documents
        )

    lines = {
        (doc_id, mask_variables(line))
        for doc_id, content in texts.items()
        for line in (content or "").split("\n")
    }
    support = Counter(key for _, tokens in lines for key in get_token_keys(tokens))
    doc_ids_by_template = defaultdict(set)
    for doc_id, tokens in lines:
        doc_ids_by_template[infer_template(tokens)].add(doc_id)
    return [
        (
            doc_id,
            content
            and "\n".join(
                line for line in content.split("\n") if not is_recurring(line)
            ),
        )
        for doc_id, content in sorted(texts.items())
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    result = without_recurring_lines(spark, sample_dir)
    assert values(result, "doc_id text") == remove_templates_brute_force(sample_texts)


def test_random_lines_match_brute_force(spark):
    rng = random.Random(1)
    tokens = ["a", "b", "7", *generate_words(1, 60)]
    weights = [60, 20, 5, *[1] * 60]
    lines = [text(rng.choices(tokens, weights, k=rng.randrange(7))) for _ in range(900)]
    texts = ["\n".join(rng.choices(lines, k=6)) for _ in range(150)] + [
        *EDGE_CASE_TEXTS
    ] * 3
    tree = TemplateTree(leading_tokens=1, min_documents=3)
    with settings(spark, MULTI_PARTITION_SETTINGS):
        result = values(
            remove_recurring_lines(make_documents(spark, texts), tree), "doc_id text"
        )
    assert result == remove_templates_brute_force(dict(enumerate(texts)), tree)


def test_variable_fields_become_wildcards_even_when_values_recur(spark):
    # Synthetic bylines: each name and town occurs six times, but each (name, town) pair is unique.
    bylines = [
        f"Posted by {name} from {town} in the forum on 2024-05-{day}"
        for name in generate_words(1, 6)
        for day, town in enumerate(generate_words(2, 6))
    ]
    bodies = [text(["Posted", "by"], generate_words(seed, 8)) for seed in range(10, 46)]
    docs = make_documents(
        spark, [f"{body}\n\n{byline}" for body, byline in zip(bodies, bylines)]
    )
    template = "Posted by <*> from <*> in the forum on <*>"
    assert values(find_recurring_lines(docs), "line template") == [(2, template)] * 36


def test_removes_only_lines_found_in_at_least_five_documents(spark):
    texts = ["in five\nin four\n1 2\n"] * 4
    texts += ["own\n" * 50_000 + " in\tfive\r\n1 2", None, "in four"]
    docs = make_documents(spark, texts, ids=[None, 0, 1, 2, 3, 4, 2])
    result = remove_recurring_lines(
        with_placeholder_columns(docs, "line lines row removed n_lines")
    )
    assert values(result, "doc_id n_lines n_removed_lines text") == [
        *[(doc_id, 4, 1, "in four\n1 2\n") for doc_id in (None, 0, 1)],
        (2, 1, 0, "in four"),
        (2, 4, 1, "in four\n1 2\n"),
        (3, 50_002, 1, "own\n" * 50_000 + "1 2"),
        (4, 0, 0, None),
    ]
    assert set(values(result, "line lines row removed")) == {("mine",) * 4}


def test_infers_template_for_very_long_line(spark):
    shared_words = generate_words(3, 100_000)
    docs = make_documents(
        spark,
        [
            text(shared_words[:9], [unique_word], shared_words[9:])
            for unique_word in generate_words(4, 5)
        ],
    )
    template = text(shared_words[:9], ["<*>"], shared_words[9:])
    assert values(find_recurring_lines(docs), "template") == [template] * 5


def test_empty_input_returns_no_rows(spark):
    assert remove_recurring_lines(make_documents(spark, [])).collect() == []
