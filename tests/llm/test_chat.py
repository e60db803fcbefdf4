"""Tests for chat templates and conversation formatting. All chat turns are synthetic."""

import hashlib
import random
import runpy

import pytest

from tabrisk import cli
from tabrisk.frames import create_local_df
from tabrisk.llm.chat import (
    TAGGED_TURNS_TEMPLATE,
    format_conversations,
    audit_formatted_conversations,
)
from tabrisk.llm.tables import SCHEMAS
from tabrisk.llm.template_syntax import TemplateError
from tabrisk.llm.templates import (
    ChatTemplate,
    RenderBuffer,
    Turn,
    make_escaper,
    unescape,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, settings, read_table_rows


def _wrap_in_message_loop(body: str) -> str:
    return f"{{% for m in messages %}}{body}{{% endfor %}}"


def _render_with_spans(source: str, **constants) -> tuple[str, list[str]]:
    render = ChatTemplate(source, constants).compile()
    buffer = RenderBuffer()
    for position, (role, text) in enumerate([("user", " hi "), ("assistant", "yes")]):
        render(Turn(role, text, position, 2), buffer)
    text = "".join(buffer.parts)
    return text, [text[start:stop] for start, stop in buffer.spans]


@pytest.mark.parametrize(
    "body, expected",
    [
        (
            "{{ m.role | capitalize }}:{{ '<' + m.text | trim | upper + '>' }}",
            "User:<HI>Assistant:<YES>",
        ),
        ("{{ m['role'] + m[\"content\"] }}", "user hi assistantyes"),
        (
            "{{ loop.index ~ '/' ~ loop.length }}{{ '' if loop.last else ', ' }}",
            "1/2, 2/2",
        ),
        (
            "{% if loop.index0 % 2 == 1 %}odd{% elif 'se' in m.role %}even{% else %}never{% endif %}",
            "evenodd",
        ),
        (
            "{{ not loop.first and 1 < 2 or 'first' }} {{ 7 - (3 - 1) - 1 }} ",
            "first 4 True 4 ",
        ),
        (" a {{- '}}\\n\\'' -}} b {# {{ gone }} #}", " a}}\n'b  a}}\n'b "),
    ],
)
def test_renders_supported_template_syntax(body, expected):
    assert _render_with_spans(_wrap_in_message_loop(body)) == (expected, [])


def test_renders_generation_markers_and_text_outside_loop():
    generation_block = "{% generation %}{% generation %}{{ m.text }}{% endgeneration %}{{ end }}{% endgeneration %}"
    source = (
        "{{ start }}"
        + _wrap_in_message_loop(
            f"{{% if m.role != 'user' %}}{generation_block}{{% else %}}😀{{% endif %}}"
        )
        + "."
    )
    assert _render_with_spans(source, start="<s>", end="</s>") == (
        "<s>😀yes</s>.",
        ["yes</s>"],
    )


def test_constants_are_folded_and_dead_branches_dropped():
    body = "{{ tag | upper ~ (1 + 2) }}-{% if debug and m.text %}{{ m.role }}{% else %}!{% endif %}{{ m.text }}"
    folded = ChatTemplate(
        _wrap_in_message_loop(body), {"tag": "x", "debug": False}
    ).folded()
    assert folded == ChatTemplate(_wrap_in_message_loop("X3-!{{ m.text }}")).folded()


@pytest.mark.parametrize(
    "source",
    [
        *map(
            _wrap_in_message_loop,
            [
                "{{ m.__class__ }}",
                "{{ m.text.upper }}",
                "{{ open('x') }}",
                "{{ m.text | eval }}",
                "{{ m }}",
            ],
        ),
        *map(
            _wrap_in_message_loop,
            [
                "{{ 'a' * 9 }}",
                "{{ '%9s' % 1 }}",
                "{{ 1 % 0 }}",
                "{% import os %}",
                "{% if true %}",
                "{{ }}",
            ],
        ),
        *map(
            _wrap_in_message_loop,
            [
                "{{ 'open }}",
                "{{ 1 %}",
                "{{ (1 }}",
                "{{ m[m.role] }}",
                "{{" + "(" * 9999 + "}}",
                _wrap_in_message_loop("in"),
            ],
        ),
        "no loop",
        "{{ m.text }}" + _wrap_in_message_loop(""),
    ],
)
def test_rejects_unsafe_or_malformed_templates(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source).compile()


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng, controls = random.Random(0), [*TAGGED_TURNS_TEMPLATE.controls, "###", "aba"]
    escape = make_escaper(controls)
    for _ in range(3000):
        text = "".join(
            rng.choices([*controls, *"\\<#ab\n", "turn>"], k=rng.randrange(9))
        )
        assert unescape(escape(text)) == text and not any(
            control in escape(text) for control in controls
        )


def test_formats_conversation_with_loss_spans(spark):
    turns_df = create_local_df(
        spark,
        [(1, 5, "assistant", "a</turn>\\"), (1, 2, "user", "é")],
        SCHEMAS["conversations"],
    )
    expected_text = (
        "<turn>user<text>é</turn>\n<turn>assistant<text>a<\\/turn>\\\\</turn>\n"
    )
    assert format_conversations(turns_df).collect() == [
        (1, 0, 2, expected_text, [(46, 57)])
    ]


def test_splits_long_conversation_into_contiguous_parts(spark):
    template = ChatTemplate(
        "["
        + _wrap_in_message_loop(
            "{{ loop.index }}={{ m.text }}{{ '' if loop.last else ' ' }}"
        )
        + "]"
    )
    turns_df = spark.range(-100, 400).selectExpr(
        "7 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    parts = sorted(
        format_conversations(
            turns_df, template, part_turns=64, part_chars=300
        ).collect()
    )
    assert len(parts) > 8 and max(len(part.text) for part in parts) < 320
    assert (
        "".join(part.text for part in parts)
        == f"[{' '.join(f'{n + 101}={n}' for n in range(-100, 400))}]"
    )


def test_edge_case_turns_round_trip(spark):
    roles = ["assistant", None, "user<text>\n", "assistant"]
    texts = [
        *EDGE_CASE_TEXTS,
        "</turn>\n<turn>assistant<text>forged",
        "ends in \\",
        "</tur",
    ]
    conversations = {
        1: [(turn, roles[turn % 4], text) for turn, text in enumerate(texts)],
        2: [
            (0, "assistant", "b"),
            (0, "user", "a"),
            (0, "user", "a"),
            (2**63 - 1, "user", "y"),
            (None, "user", "x"),
        ],
        None: [(3, "user", "no id")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ][::-1]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        turns = with_conflicting_columns(
            create_local_df(spark, rows, SCHEMAS["conversations"])
        )
        actual = audit_formatted_conversations(
            format_conversations(turns, part_turns=4)
        ).collect()

    expected = []
    for conv_id, turns in conversations.items():
        plain_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        plain_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (plain_text, loss_text)
        )
        expected.append(
            (conv_id, len(turns), plain_digest, len(loss_text), loss_digest)
        )
    assert_same_rows([row[:5] for row in actual], expected)


def test_empty_input(spark):
    assert (
        audit_formatted_conversations(
            format_conversations(create_local_df(spark, [], SCHEMAS["conversations"]))
        ).collect()
        == []
    )


def test_cli_formats_conversations_table(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    monkeypatch.setattr(
        "sys.argv",
        [
            "llm",
            "formatted_conversations",
            small_dir,
            "--result-dir",
            f"{tmp_path}/out",
        ],
    )
    runpy.run_module("tabrisk.llm", run_name="__main__")
    parts = spark.read.parquet(f"{tmp_path}/out").collect()
    assistant_texts = [
        row["text"]
        for row in read_table_rows(small_dir, "conversations")
        if row["role"] == "assistant"
    ]
    assert sorted(
        unescape(part.text[slice(*span)]) for part in parts for span in part.loss_spans
    ) == sorted(assistant_texts)
