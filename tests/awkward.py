"""Edge-case test dataset. All data is synthetic, including the malformed pages and replies."""

import json
import random
from datetime import date, datetime, timedelta

from pyspark.sql.types import StructType

from jobsift.operators.html import Selector
from jobsift.schemas import BIGINT, BOOLEAN, LABEL_TEMPLATE, TEXTS

NO_BREAK = chr(0xA0)
WIDE_SPACE = chr(0x3000)
LINE_BREAK = chr(0x2028)
NULL_LIKE_VALUES = [None, "", " ", f"\t{NO_BREAK}\n", "None", "nan", " NaN "]
IDS = [str(10000000 + number) for number in range(40)] + [
    "",
    " 7",
    "é",
    "😀",
    "ｚ",
    "a/b",
]
SKILLS = [
    "Ruby",
    " ruby ",
    f"RUBY{NO_BREAK}",
    "K",
    "K++",
    "K#",
    ".Orv",
    "PL/RQX",
    "rqx",
    "Old Name",
    "Older Name",
    "Ping",
    "Rubi",
    "Rúby",
    "R😀by",
    "Émber",
    "😀",
    "ｚ",
    "none",
    "",
    " ",
    None,
]
DESCRIPTIONS = [
    "We use Ruby, K++ and PL/RQX.\n3 - 5 YEARS of work; K. Then .orv... or ruby on   rails",
    f"WE USE RUBY, K++ AND PL/RQX.\n3 - 5 years of work; k. then .orv... or ruby on   rails{WIDE_SPACE}",
    "Founded 125 years ago. 2.5 years, 1,5 years, 7 yearly reviews; at least 2years",
    "4 years, or 3+ years, or 1–6 year, or 8 to 9 years",
    "10 + Years! 100-200 years. Émber/K#; old\nname",
    f'100% "quoted" \\ back/slash\x01{LINE_BREAK}é😀 ½ ² %s',
    "long " * 2500 + "ruby on",
    "longer " * 3500 + "12 years",
]
LINKS = [
    None,
    "a title",
    "/jobs/view/12345678/",
    "/x/1234567890123?y=1",
    "/a-12345678-b/9876543210",
    "/x?id=1234567890",
    "/x/1234567?next=/postings/87654321",
    "/Jobs/12345678",
    "/view/1234567/n99999999",
]
EDGE_CASE_ROUTES = [
    None,
    "",
    "/jobs",
    "/jobs/",
    "/jobs//1",
    f"/Jobs/{IDS[0]}",
    f"/jobs/{IDS[0]}/x",
    f"x\n/jobs/{IDS[0]}",
]

SELECTORS = [
    Selector("job_title", ".top h1 a", "text"),
    Selector("job_link", ".top h1 a", "href"),
    Selector("company_name", "div.top > span:first-child", "text"),
    Selector("location", ".top span[dir='ltr']:nth-child(3)", "text"),
    Selector("workplace_type", "ul li.pill:first-of-type", "text"),
    Selector("employment_type", "ul li.pill:nth-of-type(2)", "text"),
    Selector("company_logo_url", "a[aria-label*='logo'] img", "src"),
    Selector("job_description", "#details > div.copy", "lines"),
]
PAGE_PARTS = [
    '<div class="big top"><span> A &amp; <!-- c --> B&nbsp;</span><br><span dir=ltr>Évo</span></div>',
    "<DIV CLASS='top'><i></i><span>second</span><span dir='rtl'>no</span></DIV>",
    '<div class="top-note Top"><h1><a href="/wrong">wrong class</a></h1></div>',
    "<script>var s = \"<div class='top'><h1><a>decoy</a></h1></div>\";</script>",
    '<!-- <div class="top"><h1><a>comment</a></h1></div> -->',
    '<ul><b>x</b><li class="pill">Remote<style>li {}</style></li><li class="pill"></li></ul>',
    '<a title="a > b" aria-label="Firm logo"><p><img alt="" src="/l.png?w=1&amp;h=2"/></p></a>',
    '<a aria-label="logo"><img></a>',
    '<div id="details"><p><em class="copy">no</em></p>'
    '<div class="copy">1 < 2<p>one<br>two &#8211; 😀</p>\n<p> </p></div></div>',
]
MALFORMED_JSON = [
    None,
    "",
    f" \n{NO_BREAK}",
    '{"a": 1',
    "{'a': 1}",
    '{"a": 1} done',
    '{"a": 1}]',
    '{"a": 1}{"b": 2}',
    "```json\n{}\n```",
    '{"a": 1,}',
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "\t"}',
    "{}" + NO_BREAK,
    "1, 2",
    "[{}]",
    "null",
    "42",
    '"text"',
    "true",
]
EDGE_CASE_OBJECTS = [
    " {}\n",
    '{"job_id": {"any": ["thing"]}, "job_summary": {"role_title": "Kept"}}',
    '{"job_summary": 5, "job_summary": {"role_title": 1, "role_title": "Last \\u00e9\\/\\n"}}',
    '{"Job_Summary": {}, "job_summary.x": 1, "job_summary": {"x": 1}}',
    '{"job_summary": {"job_id": "1"}}',
    '{"benefits": {"other_benefits": ["Old"], "paid_time_off_days": "007"}}',
    '{"benefits": {"other_benefits": ["Old"], "other_benefits_keywords": null}}',
    '{"benefits": {"learning_platforms": ["a", null, " "], "paid_time_off_days": -3}}',
    '{"benefits: VOID": null}',
    '{"required_qualifications": {"technical_skills": {"databases": ["Old", 1]}}}',
    *(
        f'{{"required_qualifications": {{"experience_years_min": {number}}}}}'
        for number in (
            '"3"',
            '"-3"',
            '" 3"',
            '"3\\n"',
            '""',
            "3.0",
            "1e2",
            "true",
            2**63 - 1,
            2**63,
            f'"{2**63}"',
        )
    ),
    '{"source_file": "inner", "Salary": 1.5, "salary": {"a": 1, "a": 2}, "a.b c`d": [1, [2]], "": true}',
    '{"salary": 41000, "a/b": 1, "a": {"b": 2, "c": {"d": {"e": {"f": {"": null}}}}, "list": [{"deep": 1}]}, "é": "x"}',
    '{"salary": "much", "a": null, "😀": false, "ｚ": 1e300, "never": null}',
]


def page(job_id, title="Engineer", company="Firm", description="Some text"):
    """Build a well-formed HTML page that can be parsed with SELECTORS."""
    link = f"/jobs/view/{job_id}/" if job_id else "/no-id"
    return (
        f'<html><div class="top"><span>{company}</span><h1><a href="{link}">{title}</a></h1></div>'
        f'<div id="details"><div class="copy">{description}</div></div></html>'
    )


def _random_record(choice):
    return {
        "job_title": choice(
            [
                "Engineer",
                " ENGINEER ",
                "Sr.  Engineer | R&D 🚀",
                "K++ / K# & .ORV!",
                "?!",
                *NULL_LIKE_VALUES,
            ]
        ),
        "company_name": choice(
            [
                "Firm",
                "Firm",
                " firm",
                f"The{NO_BREAK} Firm",
                "the firm",
                "Øl",
                "😀",
                "ｚ",
                *NULL_LIKE_VALUES,
            ]
        ),
        "location": choice(
            [
                "A, B, Land",
                "a, b, land ",
                "Land",
                "Town,",
                "Évo, nan",
                "All",
                *NULL_LIKE_VALUES[:3],
            ]
        ),
        "employment_type": choice(["Full-time", "full-time ", *NULL_LIKE_VALUES[:5]]),
        "experience_level": choice(["Associate", *NULL_LIKE_VALUES]),
        "workplace_type": choice(
            ["Remote", "partly REMOTE", "Hybrid", *NULL_LIKE_VALUES[:3]]
        ),
        "applicant_count": choice(
            [
                "1,204 applicants",
                "Over 100 of 200",
                "0",
                "1234567890 or 5",
                "007",
                "٣",
                *NULL_LIKE_VALUES[:2],
            ]
        ),
        "reposted_info": choice(
            [
                "Reposted 2 weeks ago",
                "reposted1 month ago ",
                "5 hours ago",
                "1000 days ago",
                "3  days ago",
                "2025-02-30",
                "2024-02-29",
                "31/01/2025",
                "Reposted 2025-01-01",
                "1/1/2025",
                None,
            ]
        ),
        "job_description": choice(DESCRIPTIONS + NULL_LIKE_VALUES[:4]),
        "job_link": choice(LINKS),
    }


def _random_label_value(rng, name, data_type):
    if rng.random() < 0.08:
        return None
    if isinstance(data_type, StructType):
        return {
            field.name: _random_label_value(rng, field.name, field.dataType)
            for field in data_type
        }
    if name == "locations":
        return rng.choices(
            [
                f" éVO{NO_BREAK} kraj ",
                "Évo Kraj",
                "st. o'x-y",
                "😀",
                "ｚ",
                *NULL_LIKE_VALUES[:3],
            ],
            k=3,
        )
    if data_type == TEXTS:
        is_dense = name in ("general_purpose", "query", "other_benefits_keywords")
        return rng.choices(
            SKILLS, k=rng.randrange(6) if is_dense else int(rng.random() < 0.05)
        )
    values_by_field = {
        "role_title": [
            "Engineer",
            "Engineer",
            " engineer",
            "ENGINEER",
            "Analyst",
            "analyst",
            " ",
            "None",
        ],
        "role_seniority": [
            "Junior",
            "Junior",
            "Mid-Level",
            "Mid-Level",
            "Senior",
            "Senior",
            "Lead",
            "senior",
            "Sr",
        ],
        "remote_status": ["Hybrid", "hybrid", "Fully Remote", "Not Specified", ""],
        "specification_level": [
            "Not Specified",
            "Specific Location / Remote Status Identified",
        ],
    }
    string_values = values_by_field.get(name, ["Shop", "shop ", 'é"\n', " "])
    return rng.choice(
        {BIGINT: [0, 1, 2, 5, -1], BOOLEAN: [True, False]}.get(data_type, string_values)
    )


def _corrupt_value(rng, value):
    """Return the value with a few fields randomly dropped or replaced with another type."""
    if rng.random() < 0.01:
        return rng.choice([None, 7, "text", [1, "a", None], {"extra": 1}, False])
    if isinstance(value, dict):
        return {
            key: _corrupt_value(rng, child)
            for key, child in value.items()
            if rng.random() > 0.1
        }
    return value


def generate_edge_case_tables(seed):
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    dates = [
        date(2024, 12, 29) + timedelta(days)
        for days in (0, 1, 2, 9, 15, 16, 35, 36, 42, 43, 43, 43)
    ]
    timestamps = [
        datetime(2025, 2, 10, 6),
        datetime(2025, 2, 11, 0, 30),
        datetime(2025, 2, 11, 23, 59, 59, 5),
    ]

    staged = {}
    for job_id in IDS * 3 + IDS[:1] * 60:
        source_file = choice(
            [
                f"a_id{job_id}.html",
                "b_id12345678.html",
                "😀.html",
                "ｚ_id12345678.html\n",
            ]
        )
        key = {
            "job_id": job_id,
            "ingestion_date": choice(dates),
            "source_file": source_file,
        }
        staged[tuple(key.values())] = key | _random_record(choice)
    staged = list(staged.values())

    def generate_label_sections():
        return _random_label_value(rng, "", LABEL_TEMPLATE) or {}

    labels = [
        {"job_id": job_id, **generate_label_sections()}
        for job_id in [*IDS[:24], *IDS[:5], *IDS[-6:-2], "orphan", None, None]
    ]
    payloads = (
        MALFORMED_JSON
        + EDGE_CASE_OBJECTS
        + [
            json.dumps(_corrupt_value(rng, generate_label_sections()))
            for _ in range(40)
        ]
    )
    rng.shuffle(payloads)

    def generate_html():
        full_html = f"<!DOCTYPE html><HTML><body>{''.join(rng.sample(PAGE_PARTS, 5))}{page(choice([None, *IDS[20:40]]))}"
        truncated_html = full_html[
            : choice(
                [
                    index
                    for index, char in enumerate(full_html)
                    if full_html.startswith("</span>", index)
                ]
            )
        ]
        return choice(
            [
                full_html,
                full_html,
                full_html,
                full_html.replace("</html>", "</HTML>"),
                truncated_html,
                None,
                "",
                "429 slow down",
            ]
        )

    paths = [
        "s://b/postings_2025-02-10.parquet",
        "s://b/old/postings_2025-02-10.parquet",
        "postings_2025-01-07.parquet",
        "s://b/postings_2025-01-20.parquet",
        "s://b/old/postings_2025-02-30.parquet",
        "s://b/postings_0.parquet",
        "s://b/Postings_2025-02-11.parquet",
        "s://b/postings_2025-02-11.parquet.tmp",
        "s:///postings_.parquet",
        "s://b/",
        "s://b/xpostings_2025-02-11.parquet",
    ]
    landed = [
        {
            "landing_path": choice(paths[:3] + paths),
            "job_id": choice([None] * 4 + IDS),
            "experiments": "x",
            "source_file": choice([None, "a", "bb", "😀😀😀"]),
            **_random_record(choice),
        }
        for _ in range(200)
    ]
    sightings = [
        {
            "sighting_id": index,
            "search_id": choice([1, 2, 3]),
            "seen_at": choice(timestamps) + timedelta(minutes=choice([0, 29, 30])),
            "keywords": choice(["data", "Data "]),
            "search_location": choice(["Land", ""]),
            "page_num": choice([1, 2, 110]),
            "scroll_pass": choice([1, 2, 3]),
            "job_id": choice([None, "", "new", *IDS[18:30]]),
        }
        for index in range(150)
    ]
    aliases = [
        ("Ruby", "Ruby"),
        ("Ruby", "Ruby"),
        (" RUBY", "ruby"),
        ("ruby on rails", "Ruby"),
        ("K", "K"),
        ("K++", "K++"),
        ("k++", "K"),
        (".Orv", ".Orv"),
        ("Older Name", "Old Name"),
        ("old name", "RUBY "),
        ("Ping", "Pong"),
        ("Pong", "Ping"),
        ("Émber", "Unlisted"),
        ("...", "Dots"),
        (" ", "Blank"),
    ]
    return {
        "staged_postings": staged + rng.choices(staged, k=30),
        "posting_labels": labels + rng.choices(labels, k=8),
        "landed_records": landed + rng.choices(landed, k=20),
        "card_sightings": sightings + rng.choices(sightings, k=30),
        "job_pages": [
            {
                "page_id": index,
                "run_at": choice(timestamps),
                "html": generate_html(),
                "card_job_id": choice([None, "1", "1", "2", "2"]),
                "keywords": choice(
                    [None, f'_K#/.ORV{NO_BREAK} "sénior"\t', "?" * 49 + "😀 cut", "..."]
                ),
                "search_location": choice([None, *["Évo Land"] * 5]),
                "page_num": choice([None, 3, 3, 120]),
                "source_file": f"{index}{choice(['.html'] * 5 + ['.htm', '.HTML', '.txt'])}",
            }
            for index in range(90)
        ],
        "label_replies": [
            {
                "reply_id": index * 1000 - 5,
                "job_id": choice(IDS[20:]),
                "replied_at": choice(timestamps),
                "raw_json": payload,
            }
            for index, payload in enumerate(payloads)
        ],
        "json_files": [
            {"source_file": f"{index}.json", "body": payload}
            for index, payload in enumerate(payloads)
        ]
        + [
            {"source_file": "a.JSON", "body": "{}"},
            {"source_file": "b.txt", "body": None},
        ],
        "detail_requests": [
            {"request_id": index, "requested_at": timestamps[0], "pathname": path}
            for index, path in enumerate(
                EDGE_CASE_ROUTES + [f"/jobs/{job_id}" for job_id in IDS]
            )
        ],
        "label_vocabulary": [
            {"field": field, "alias": alias, "canonical": canonical}
            for field, entries in {
                "general_purpose": aliases,
                "query": [("RQX", "RQX"), ("PL/RQX", "PL/RQX"), ("K", "Kay")],
                "role_seniority": [
                    ("Junior", "Junior"),
                    ("Senior", "Senior"),
                    ("Sr", "Senior"),
                ],
                "methodologies_practices": [("work", "Work")],
                "experience_years_min": [("1", "1")],
                "no_such_leaf": [("a", "a")],
            }.items()
            for alias, canonical in entries
        ],
        "chart_catalogue": [
            {"chart_path": path, "chart_group": group, "top_n": top_n}
            for path, group, top_n in [
                ("company_name", "general", 3),
                ("ingestion_date", "skill", 10),
                ("skills_summary", "skill", 10),
                ("job_summary.visa_sponsorship", "skill", 10),
                ("job_summary", "general", 15),
                ("Company_Name", "general", 15),
                ("required_qualifications.experience_years_min", "skill", 2),
                ("required_qualifications.technical_skills.databases", "skill", 10),
                (
                    "required_qualifications.technical_skills.programming_languages.query",
                    "skill",
                    4,
                ),
                (
                    "required_qualifications.technical_skills.data_architecture_concepts.data_modeling",
                    "skill",
                    10,
                ),
            ]
        ],
        "page_selectors": [selector._asdict() for selector in SELECTORS],
    }
