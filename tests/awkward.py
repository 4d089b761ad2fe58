"""Generate edge-case test tables. All text, including the deliberately corrupted values, is synthetic."""

import csv
import io
import json
import random
from datetime import timedelta

from tests.support import utc, write_table

NAN = float("nan")
PADDING = ("", "", "", " ", "\t", "\xa0", "\n", "  ")

SKILLS = [
    ("C", "Languages", "c language"),
    ("C++", "Languages", " cpp | c plus plus "),
    ("C#", "Languages", None),
    (".NET", "Hosting (Ops)", "dotnet||.net core"),
    ("CI/CD", "Hosting (Ops)", "ci cd|ci-cd"),
    ("Node.js", "hosting ops", "node|nan"),
    ("Data Modelling", "Data", "dm|data  modelling|modelling"),
    ("Data Mining", "Data", "dm|mining"),
    ("Café Maths", "Énigme", "cafe maths"),
    ("R&D", "Data", "r and d|(r)"),
    ("Arrows", "Énigme", "->|//|\\E[x]"),
    (" Padded ", "Data", "None"),
    (" ", "Data", "ghost"),
    ("C", "Data", "ansi c|clang"),
]
ROLES = [
    (7, "Build", "Engineer", "engineer|c++| build |build|ci/cd", "C|CI/CD"),
    (
        2**33,
        "Study",
        "Analyst",
        "analyst|data mining|report_card||",
        "Data Mining|Data Modelling",
    ),
    (9, "Study", "Scientist", "scientist|data mining|engineer", None),
    (-3, "Care", "Keeper of the Records", None, "Café Maths|Node.js"),
]
TERM_LISTS = {
    "stop_words": ("the", "of", "and", "of", "o'clock", "${x}"),
    "dump_relevance": (
        "c++",
        "data mining",
        "café",
        "engineer pune",
        " ",
        "ci/cd",
        "analyst",
        "analyst",
    ),
    "sample_relevance": ("gin", "c++", "", "ANALYST"),
}
ABBREVIATIONS = [
    ("js", "Node.js"),
    ("js", "JS"),
    ("js", None),
    ("cpp", "Never"),
    ("ml", None),
    ("a.b", "Dotted"),
]

WORDS = (
    "C",
    "c++",
    "C#",
    "C+++",
    "xC",
    "éC",
    "CPP",
    "c plus plus",
    "c  plus plus",
    ".NET",
    "x.net",
    ".net core",
    "CI/CD",
    "ci-cd",
    "node.js",
    "Node.jsx",
    "DM",
    "data modelling",
    "Data\nMining",
    "data mining",
    "CAFÉ MATHS",
    "R&D",
    "r and d",
    "(R)",
    "a->b",
    "->",
    "//",
    "\\e[X]",
    "padded",
    "ghost",
    "ansi c",
    "clang",
    "nan",
    "none",
    "engineer",
    "Engineers",
    "analyst",
    "_analyst",
    "scientist",
    "build",
    "report_card",
    "records",
    "keeper",
    "study",
    "the",
    "of",
    "and",
    "<b>",
    "</p>",
    "<a\nhref>",
    "<>",
    "<",
    ">",
    "https://x.example/c++?a=1",
    "HTTP://UP",
    "http://",
    "🚀",
    "डेटा",
    "&amp;",
    "international",
    "Senior",
    "sr.",
    "SR ",
    "jr.",
    "Associate",
    "staff",
    "head of",
    "2+",
    "5+ years",
    "3-5 yrs",
    "7 to 9 Years",
    "min. 11 yr",
    "at least 1 year",
    "4 years of experience",
    "12 years",
    "8-12 LPA",
    "8.125 lakhs to 12.005",
    "400-500 lpa",
    "0.4 lac",
    "12.345LPA",
    "9 to 3 lacs",
    "Rs. 10,00,500",
    "₹850500",
    "years 200000",
    "1,20,000 pages",
    "INR 99,999",
    "rs ,",
    "Confidential",
    "Full-time",
    "part time",
    "contractor",
    "PERMANENT",
    "remote",
    "hybrid",
    "99999999999999999999999+ years",
    "pune",
    "|",
    ",",
    '"',
)
COMPANIES = (
    "Acme",
    "acme",
    " Acme",
    "Société Ö",
    "",
    " ",
    None,
    "Unknown",
    "N/A",
    'Say "hi", Ltd',
    "{Braces}",
    "𝒜 Ltd",
)
LOCATIONS = (
    "Pune",
    "PUNE",
    "new-delhi",
    "d'oravi",
    "Velmapur",
    "Émbaru",
    "éMBARU",
    "a1b c_d",
    "ｚ",
    "𝒜",
    "",
    "\xa0",
    None,
)
EXPERIENCE_LEVELS = (
    "Entry",
    "Mid",
    "Senior",
    "mid-LEVEL",
    "Senior Manager",
    " unknown ",
    "Nan",
    "vice-chair",
    "",
    " ",
    None,
)
EMPLOYMENT_TYPES = (
    "full_time",
    "Remote, full",
    "ONSITE",
    "By department",
    "Contract",
    "gig",
    "none",
    "",
    None,
)
SOURCES = (
    "live_api",
    " LIVE API ",
    "live_market",
    "Portal",
    "board sample",
    "board",
    "Fair",
    "None",
    "unknown",
    "",
    None,
)
ROLE_LABELS = (
    "Engineer",
    "engineer",
    "Analyst",
    "Metrics Analyst",
    "Insight Scientist",
    "Émigré",
    "",
    None,
)
TAGS = (
    "C",
    "C",
    "c",
    "C++",
    "Data Mining",
    "Data Mining",
    "Node.js",
    "Zeta",
    "Éta",
    "a b",
    "NaN",
    "<NA>",
    "none",
    "",
    "nano",
)
DATES = (
    "2024-02-29",
    "2023-02-29",
    "2024-01-31 23:30:00",
    "2024-03-01T02:00:00+05:30",
    "2024-05-31T23:59:59.123456Z",
    "2024-06-30 22:00:00-03:00",
    "2024-13-01",
    "2024-1-5",
    "2024-01-01T25:00:00",
    "2024-01-01x",
    "1899-12-31",
    "20240101",
    "soon",
    "NaT",
    "",
    None,
)
RELATIVE_DATES = (
    "17 days ago",
    "a Month ago",
    "3 MONTHS AGO",
    "1 year 2 months ago",
    "Today",
    "last Friday",
    "3 weeks ago",
    "126 years ago",
    "127 years ago",
    "0 days",
    "99999999999999999999 days ago",
    "30+ days ago",
    *DATES,
)
NUMBERS = (
    "7",
    "7.5",
    "-1",
    "0",
    "+.5",
    "5.",
    "1e1",
    "1e999",
    "NaN",
    "Infinity",
    "7d",
    "0x1p3",
    "8,50,000",
    "١٢",
    "",
    None,
)
SALARY_TEXTS = (
    "8-12 LPA",
    "8.005 lakh to 1200 Lakhs",
    "3-5 Lacs PA",
    "€100,472 - €150,708",
    "$ 60,500.5",
    "£950",
    "₹99,500",
    "€,",
    "$45 per hour",
    "9,50,500 - 12,00,000",
    "1.235",
    "0.4",
    "45000",
    "-7",
    "30000001",
    "99999",
    "100000",
    "1,,2",
    "a place",
    "Not disclosed",
    "0",
    "300",
    "300.004",
    "",
    None,
)
CSV_HEADERS = (
    (
        "job_id",
        "posted_date",
        "company",
        "job_title",
        "location",
        "job_description",
        "source",
        "salary_min_lpa",
    ),
    (
        "Job Title",
        " JOB-DESCRIPTION ",
        "Company_Name",
        "City",
        "Date",
        "salary-min",
        "Salary-Max",
    ),
    (
        "description",
        "title",
        "Company Name",
        "notes, internal",
        "Source",
        "experience_level",
        "employment_type",
    ),
    ("title", "job_title", "description"),
    ("title", "description", "x", "x"),
    ("position", "description"),
)
MALFORMED_PAYLOADS = (
    None,
    "",
    "<html>",
    "[]",
    '[{"results": [{"id": 1}]}]',
    '{"results": {"id": 1}}',
    '{"results": null}',
    "{}",
    "7",
    '{"results": [{"id": 1}',
    '{"results": [{"id": 1}]} x',
    '{"results": [{"id": 1}]}}',
    "{'results': []}",
)


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def padded(self, choices):
        value = self.pick(choices)
        return (
            value if value is None else self.pick(PADDING) + value + self.pick(PADDING)
        )

    def text(self, max_words: int) -> str | None:
        if self.random.random() < 0.05:
            return self.pick((None, "", " ", "<br>"))
        words = self.random.choices(WORDS, k=self.random.randint(1, max_words))
        return "".join(
            word + self.pick((" ", " ", " ", " ", ". ", "\n", "\xa0", "/", ""))
            for word in words
        )

    def moment(self, days: int = 1000):
        return utc("2023-12-31 23:00") + timedelta(
            days=self.random.randrange(days), minutes=self.pick((0, 59, 61))
        )

    def keyed(self, key_column: str, rows: list[dict]) -> list[dict]:
        """Append some duplicate rows, then assign unique, non-contiguous ids in random order, some exceeding 32 bits."""
        rows = rows + self.random.choices(rows[:10], k=len(rows) // 5)
        ids = self.random.sample(range(-50, 5000), len(rows))
        return [
            {**row, key_column: row_id if row_id % 3 else row_id * 2**33 + 2**32}
            for row, row_id in zip(rows, ids)
        ]

    def posting(self) -> dict:
        salaries = (
            None,
            NAN,
            0.0,
            -0.0,
            4.0,
            4.005,
            7.5,
            12.25,
            30.0,
            round(self.random.uniform(3, 40), 2),
        )
        tags = "|".join(self.padded(TAGS) for _ in range(self.random.randrange(7)))
        return {
            "loaded_at": self.moment(),
            "job_id": f"J{self.random.randrange(300)}",
            "posted_date": self.pick(
                (None, self.moment(60), self.moment(400), self.moment(400))
            ),
            "company": self.pick(COMPANIES),
            "job_title": self.pick((self.text(2), "z", "Z++ dev")),
            "location": self.pick(LOCATIONS),
            "employment_type": self.pick(EMPLOYMENT_TYPES),
            "experience_level": self.pick(EXPERIENCE_LEVELS),
            "salary_min_lpa": self.pick(salaries),
            "salary_max_lpa": self.pick(salaries),
            "job_description": self.text(25),
            "source": self.pick(SOURCES),
            "role_label": self.pick(ROLE_LABELS),
            "skill_tags": self.pick((tags, tags, tags, None)),
        }

    def raw_posting(self) -> dict:
        return {
            "loaded_at": self.moment(),
            "job_id": self.pick((None, "R1", "R2", "")),
            "posted": self.padded(DATES),
            "company_name": self.pick(COMPANIES),
            "title": self.text(3),
            "city": self.padded(LOCATIONS),
            "employment_type": self.padded(EMPLOYMENT_TYPES),
            "experience_level": self.pick(EXPERIENCE_LEVELS),
            "salary_min": self.padded(NUMBERS),
            "salary_max": self.padded(NUMBERS),
            "description": self.pick(
                (self.text(15), self.text(15), "x" * 20, "y" * 21)
            ),
            "source": self.pick(SOURCES),
        }

    def upload(self) -> dict:
        header = self.pick(CSV_HEADERS)
        buffer = io.StringIO()
        line_ending = self.pick(("\n", "\r\n"))
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=self.pick((csv.QUOTE_ALL, csv.QUOTE_MINIMAL)),
        )
        writer.writerow(header)
        for _ in range(self.random.randrange(6)):
            n_fields = len(header) + self.pick((0, 0, 0, -1, 1))
            fields = [
                self.pick((self.text(8), self.padded(NUMBERS), "a\r\n\r\nb", '"', "\\"))
                for _ in range(n_fields)
            ]
            writer.writerow(fields)
            buffer.write(self.pick(("", "", line_ending, " " + line_ending)))
        text = self.pick(("", "\ufeff", line_ending)) + buffer.getvalue().removesuffix(
            self.pick((line_ending, ""))
        )
        return {
            "landed_at": self.moment(),
            "file_name": "a.csv",
            "csv_text": self.pick((*[text] * 12, None, "", "\ufeff\n")),
        }

    def ad(self):
        def generate_name_field(choices):
            value = self.padded(choices)
            return self.pick(
                (
                    value,
                    {"display_name": value},
                    {"display_name": value, "area": ["x"]},
                    {"label": "x"},
                )
            )

        salaries = (
            850500,
            1200000.0,
            "1200000",
            " 7.125 ",
            45000,
            0,
            -1,
            0.5,
            300,
            30000001,
            "ask us",
            True,
            None,
            [1],
        )
        fields = {
            "id": self.pick(
                (
                    self.random.randrange(200),
                    str(self.random.randrange(200)),
                    " 7 ",
                    2**40,
                    "",
                    None,
                )
            ),
            "created": self.padded(DATES),
            "title": self.pick((self.text(3), "Engineer")),
            "description": self.text(self.pick((4, 40))),
            "company": generate_name_field(COMPANIES),
            "location": generate_name_field(LOCATIONS),
            "category": generate_name_field(EMPLOYMENT_TYPES),
            "contract_time": self.pick(
                (" FULL_TIME ", "part_time", "full", *[None] * 6)
            ),
            "contract_type": self.pick(("time", "permanent", "part_time", *[None] * 6)),
            "salary_min": self.pick(salaries),
            "salary_max": self.pick(salaries),
            "salary_is_predicted": self.pick(("0", 1, "x", False, None)),
            "redirect_url": self.padded(("https://x.example/1", "", None)),
        }
        sampled_fields = {
            key: value for key, value in fields.items() if self.random.random() < 0.75
        }
        return self.pick(
            (
                *[sampled_fields] * 30,
                {},
                None,
                5,
                "text",
                [sampled_fields],
                json.dumps(sampled_fields),
            )
        )

    def page(self) -> dict:
        ads = [self.ad() for _ in range(self.random.randrange(20))]
        payload = json.dumps(
            {"count": 1, "results": ads},
            ensure_ascii=self.pick((True, False)),
            indent=self.pick((None, 1)),
        )
        return {
            "fetched_at": self.pick((self.moment(200), utc("2024-03-30"))),
            "country": "in",
            "search_query": self.padded(
                ("analyst", "analyst", "Analyst", "engineer", "engineer", "c", "", None)
            ),
            "search_location": self.padded(("Pune", "", None)),
            "page_no": self.pick((1, 2)),
            "results_per_page": 10,
            "max_days_old": self.pick((0, 30, 2**31 - 1)),
            "payload": self.pick(
                (payload, payload, f" {payload}\n", self.pick(MALFORMED_PAYLOADS))
            ),
        }

    def board_line(self) -> dict:
        return {
            "job_title": self.text(2),
            "seniority_level": self.padded(EXPERIENCE_LEVELS),
            "status": self.padded(EMPLOYMENT_TYPES),
            "company": self.pick(COMPANIES),
            "location": self.padded(LOCATIONS),
            "post_date": self.padded(RELATIVE_DATES),
            "industry": self.padded(("Retail", "", None)),
            "salary": self.padded(SALARY_TEXTS),
            "skills": self.text(3),
        }

    def dump_row(self) -> dict:
        return {
            "title": self.pick((self.text(2), "Analyst")),
            "job_id": self.pick((None, *[self.random.randrange(400) + 2**40] * 9)),
            "currency": self.padded(("INR", "usd", "EUR", "GBP", "XTS", None)),
            "job_uploaded": self.padded(RELATIVE_DATES),
            "company_name": self.pick(COMPANIES),
            "tags_and_skills": self.text(3),
            "experience": self.padded(
                ("2-5 Yrs", "11+", "FRESHER", "entry level", "Any", "engineer", None)
            ),
            "salary": self.padded(SALARY_TEXTS),
            "location": self.padded(LOCATIONS),
            "job_description": self.text(12),
            "minimum_salary": self.padded(SALARY_TEXTS),
            "maximum_salary": self.padded(SALARY_TEXTS),
            "minimum_experience": self.pick(
                (None, None, NAN, -1.0, 1.0, 1.5, 3.0, 6.0, 10.0, 10.5)
            ),
        }

    def candidate(self) -> dict:
        raw_skills = (
            "c",
            "C++",
            "c-plus-plus",
            "DM",
            "JS",
            "cpp",
            "ml",
            "a.b",
            "nan",
            "None",
            "ghost",
            "++",
            "zeta",
            "",
            "PADDED",
        )
        skills = "".join(
            self.padded(raw_skills) + self.pick("|,")
            for _ in range(self.random.randrange(6))
        )
        return {
            "target_role": self.pick((*ROLE_LABELS, "ANALYST", " Analyst")),
            "current_skills": skills or None,
        }

    def request(self) -> dict:
        return {
            "received_at": self.moment(),
            "endpoint": self.pick(("role", "role", "salary", "salary", "Role")),
            "job_text": self.text(12),
            "role_label": self.pick((*ROLE_LABELS, "Unseen")),
            "location": self.pick(LOCATIONS),
            "experience_level": self.pick(EXPERIENCE_LEVELS),
            "skill_count": self.pick((0, 2, 5, 9, -1, None)),
        }


def write_edge_case_tables(data_dir, seed: int = 1, n_rows: int = 300) -> None:
    generator = _RowGenerator(seed)
    for table_name, key_column, generate_row, row_count, n_redelivered in (
        ("postings", "row_no", generator.posting, n_rows, 0),
        ("raw_postings", "row_no", generator.raw_posting, n_rows, 0),
        ("csv_uploads", "upload_id", generator.upload, n_rows // 4, 0),
        ("api_pages", "page_id", generator.page, n_rows // 3, 10),
        ("board_feed", "row_no", generator.board_line, n_rows, 0),
        ("market_dump", "row_no", generator.dump_row, n_rows, 0),
        ("candidates", "candidate_id", generator.candidate, n_rows // 3, 0),
        ("score_requests", "request_id", generator.request, n_rows // 3, 10),
    ):
        keyed_rows = generator.keyed(
            key_column, [generate_row() for _ in range(row_count)]
        )
        write_table(data_dir, table_name, keyed_rows + keyed_rows[:n_redelivered])

    write_table(
        data_dir,
        "skill_taxonomy",
        [dict(zip(("canonical_skill", "category", "aliases"), row)) for row in SKILLS],
    )
    role_columns = (
        "role_no",
        "occupation_family",
        "role_label",
        "role_keywords",
        "core_skills",
    )
    write_table(
        data_dir, "occupation_taxonomy", [dict(zip(role_columns, row)) for row in ROLES]
    )
    term_rows = [
        {"list_name": name, "term": term}
        for name, terms in TERM_LISTS.items()
        for term in terms
    ]
    term_rows += [
        {"list_name": "skill_fallback", "term": term, "maps_to": skill}
        for term, skill in ABBREVIATIONS
    ]
    write_table(data_dir, "term_lists", term_rows)
