"""Tests for chat templates and conversation formatting. All conversations are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mirrorlog.llm.chat import (
    TAGGED_CONTROL_TOKENS,
    format_conversations,
    parse_tagged_turns,
    tagged_template,
)
from mirrorlog.llm.chat_audit import chat_round_trip
from mirrorlog.llm.template_compiler import (
    RenderBuffer,
    compile_template,
    fold_constants,
    unescape,
)
from mirrorlog.llm.template_syntax import (
    Constant,
    TurnLoop,
    Name,
    Output,
    TemplateError,
    parse_template,
)
from mirrorlog.session import create_small_df
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.building import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
adversarial_text = st.lists(
    st.sampled_from(
        [*TAGGED_CONTROL_TOKENS, "\\", "<", "/turn>", "turn>", "\n", "a", "😀"]
    )
).map("".join)


def render_with_loss_spans(
    render_turn, *turns: tuple[str, str]
) -> tuple[str, list[str]]:
    """Render the turns and return the full text and the substrings covered by loss spans."""
    buffer = RenderBuffer()
    for index, turn in enumerate(turns):
        render_turn(*turn, index, len(turns), buffer)
    text = "".join(buffer.pieces)
    return text, [text[start:end] for start, end in buffer.spans]


def wrap_in_message_loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


def test_renders_template_with_header_branches_and_footer():
    source = """{{ bos }}{% set gap = '|' %}{# a comment #}
        {%- for m in messages -%}
            {%- if m['role'] == 'user' %}Q{{ loop.index }}/{{ loop.length }}: {{ m.content | trim }}
            {%- elif m.role in ['assistant', 'tool'] %}A: {% generation %}{{ m.content + eos }}{% endgeneration %}
            {%- else %}{{ m.content | upper }}{% endif %}{{ gap if not loop.last }}
        {%- endfor %}{{ '}}' if prompt else '' }}"""
    template = compile_template(source, bos="<s>", eos="</s>", prompt=True)
    assert render_with_loss_spans(
        template, ("system", "be brief"), ("user", " hi "), ("assistant", "yo")
    ) == (
        "<s>BE BRIEF|Q2/3: hi|A: yo</s>}}",
        ["yo</s>"],
    )


@pytest.mark.parametrize(
    ("expression", "text"),
    [
        ("'a' + x | upper", "aB"),
        ("1 + 7 % 4 - 2", "2"),
        ("not x == 'b' or x not in 'abc'", "False"),
        ("x and '' or 'c' ~ 1", "c1"),
        ("(x ~ x) | replace('b', '\\n') | length >= 2", "True"),
        ("none | default(x)", "b"),
        (" or ".join(["not x"] * 40 + ["x"]), "b"),
    ],
)
def test_constant_folding_matches_runtime_evaluation(expression, text):
    output = "{{ " + expression + " }}"
    assert (
        render_with_loss_spans(
            compile_template(wrap_in_message_loop(output), x="b"), ("", "")
        )[0]
        == text
    )
    assert (
        render_with_loss_spans(
            compile_template(wrap_in_message_loop("{% set x = m.content %}" + output)),
            ("", "b"),
        )[0]
        == text
    )


def test_constant_folding_merges_text_and_removes_dead_branches():
    source = wrap_in_message_loop(
        "<{{ name | upper }}{% if 1 > 2 %}{{ m.role }}{% else %}>{% endif %}{{ m.content }}"
    )
    expected = (TurnLoop("m", (Output(Constant("<BOT>")), Output(Name("m.content")))),)
    assert fold_constants(parse_template(source), {"name": "bot"}) == expected


def test_loop_assignment_is_not_folded_and_is_scoped_to_its_turn():
    source = (
        "{% set x = 1 %}"
        + wrap_in_message_loop("{% if loop.first %}{% set x = 2 %}{% endif %}{{ x }}")
        + "{{ x }}"
    )
    assert (
        render_with_loss_spans(compile_template(source), ("", ""), ("", ""))[0] == "211"
    )


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.__class__ }}",
        "{{ m['__class__'] }}",
        "{{ m.content.format }}",
        "{{ open('file') }}",
        "{{ m.content | eval }}",
        "{{ 'a' * 99 }}",
        "{{ '%9s' % 1 }}",
        "{{ messages }}",
        "{% import 'os' %}",
        "{% if true %}",
        "{{ m.role",
        wrap_in_message_loop(""),
        "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}",
    ],
)
def test_rejects_unsafe_or_invalid_templates_at_compile_time(body):
    with pytest.raises(TemplateError):
        compile_template(wrap_in_message_loop(body))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    turns=st.lists(
        st.tuples(st.just("assistant") | adversarial_text, adversarial_text),
        min_size=1,
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection_and_round_trips(turns):
    text, loss_texts = render_with_loss_spans(tagged_template(), *turns)
    assert [text.count(token) for token in TAGGED_CONTROL_TOKENS] == [len(turns)] * 3
    assert parse_tagged_turns(text) == turns
    assert list(map(unescape, loss_texts)) == [
        content for role, content in turns if role == "assistant"
    ]


def test_formats_conversation_as_one_row_with_code_point_spans(spark):
    turns = create_small_df(
        spark, [(1, 1, "assistant", "é</turn>"), (1, 0, "user", "😀")], TURNS_SCHEMA
    )
    (row,) = format_conversations(
        turns, tagged_template(add_generation_prompt=True)
    ).collect()
    assert (
        row.text
        == "<turn>user<text>😀</turn>\n<turn>assistant<text>é<\\/turn></turn>\n<turn>assistant<text>"
    )
    assert (row.first_turn, row.is_whole, row.loss_spans) == (0, True, [(46, 55)])


def test_split_conversation_concatenates_to_full_rendering(either):
    template = compile_template(
        "["
        + wrap_in_message_loop(
            "{{ loop.index }}={{ m.content }}{{ ',' if not loop.last }}"
        )
        + "]"
    )
    turn_numbers = [*range(-20, 200, 3), None]
    turns = create_small_df(
        either,
        [(7, number, "user", str(number)) for number in turn_numbers],
        TURNS_SCHEMA,
    )
    parts = sorted(
        format_conversations(
            turns, template, turns_per_slice=50, part_chars=40
        ).collect()
    )
    assert len(parts) > 10 and not any(part.is_whole for part in parts)
    assert (
        "".join(part.text for part in parts)
        == render_with_loss_spans(
            template, *(("user", str(number)) for number in turn_numbers)
        )[0]
    )


@pytest.mark.parametrize(
    "options", [{}, {"turns_per_slice": 2, "part_chars": 1}], ids=["whole", "in parts"]
)
def test_edge_case_turns_round_trip(either, options):
    rows = [
        *[(1, 0, "assistant", "twice")] * 2,
        (1, 0, "assistant", "tie"),
        (1, None, "assistant", None),
        (1, 5, None, "no role"),
        (None, 2, "user", "\\"),
        (None, 1, "assistant", "<turn>\\" * 200_000),
        (2, None, None, None),
    ]
    turns = with_conflicting_columns(
        create_small_df(either, rows, TURNS_SCHEMA), "slice", "length"
    )
    assert_rows(
        chat_round_trip(turns, **options).drop("formatted_chars"),
        brute_force.compute_chat_digests(rows),
    )


def test_empty_input_returns_no_conversations(spark):
    assert chat_round_trip(create_small_df(spark, [], TURNS_SCHEMA)).collect() == []
