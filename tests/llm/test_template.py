"""Tests for the template language. All messages are synthetic test data."""

import pytest

from railtally.llm.template import Template
from railtally.llm.template_syntax import Block, Constant, Output, TemplateError

MESSAGES = [
    {"role": "system", "content": " Be brief. "},
    {"role": "user", "content": "Hi"},
    {"role": "assistant", "content": "Hé🦄"},
]


def render_template(source, **constants):
    return "".join(Template(source, constants).render(MESSAGES).parts)


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("it's {# no {{ tag #}{ plain }", "it's { plain }"),
        ("a  {{- 'b' -}}\n c {{ 'd' }} e", "abc d e"),
        (r"""{{ "}}\n" ~ 'it\'s' ~ 1 ~ none }}""", "}}\nit's1"),
        ("{{ 1 + 7 % 4 - 2 }} {{ (1 + 7) % 4 }} {{ 5 - 2 - 1 }}", "2 0 2"),
        ("{{ '[' + messages[0]['content'] | trim | upper + ']' }}", "[BE BRIEF.]"),
        (
            "{{ messages[-1].role }}{{ messages[7].role }}{{ messages | length }}",
            "assistant3",
        ),
        ("{{ not 1 == 2 and 'b' not in 'abc' or 'other' }}", "other"),
        (
            "{{ missing and missing + 1 }}{{ 'y' if messages else 'n' }}{{ 'z' if false }}",
            "y",
        ),
        (
            "{% for m in messages %}{{ loop.index }}{{ ',' if not loop.last }}{% endfor %}",
            "1,2,3",
        ),
        (
            "{% set x = 1 %}{% for m in messages %}{% set x = x + 1 %}{{ x }}{% endfor %}",
            "222",
        ),
        (
            "{% for m in messages %}{% if loop.first %}a{% elif m.role == 'user' %}b"
            "{% else %}c{% endif %}{% endfor %}",
            "abc",
        ),
    ],
)
def test_renders_supported_syntax(source, expected):
    assert render_template(source) == expected


@pytest.mark.parametrize(
    "source",
    [
        "{{ open",
        "{{ }}",
        "{{ 1 + }}",
        "{% if true %}",
        "{% endfor %}",
        "{% import os %}",
        "{{ messages.clear() }}",
        "{{ 'a' * 999999 }}",
        "{{ messages | attr }}",
        "{% set messages = 1 %}",
    ],
)
def test_rejects_invalid_or_unsupported_syntax(source):
    with pytest.raises(TemplateError):
        Template(source, {})


def test_python_attributes_are_inaccessible():
    assert (
        render_template("{{ messages.__class__ }}{{ messages[0].keys }}{{ ''.format }}")
        == ""
    )


def test_constant_folding_produces_single_output_node():
    source = "{{ bos ~ 1 + 0 if false else bos }}a{% if on or x %}{{ 'b' | upper }}{% endif %}c"
    tree = Template(source, {"bos": "<s>", "on": True}).tree
    assert tree == Block((Output(Constant("<s>aBc")),))


def test_generation_spans_use_code_point_offsets():
    inner = "{% generation %}{{ m.content }}{% endgeneration %}"
    source = (
        "{% for m in messages %}<{% generation %}"
        + inner
        + "!{% endgeneration %}{% endfor %}"
    )
    assert Template(source, {}).render(MESSAGES[::-1]).spans == [
        (1, 5),
        (6, 9),
        (10, 22),
    ]


def test_divisible_template_renders_in_chunks():
    loop = "{% for m in messages %}{{ loop.index ~ of ~ loop.length }};{% endfor %}"
    template = Template("{% set of = '/' %}<" + loop + ">", {})
    chunks = [
        template.render([message], i, 2 - i) for i, message in enumerate(MESSAGES)
    ]
    assert ["".join(chunk.parts) for chunk in chunks] == ["<1/3;", "2/3;", "3/3;>"]
    assert (
        template.divisible
        and not Template(loop + "{{ messages[0].role }}", {}).divisible
    )
