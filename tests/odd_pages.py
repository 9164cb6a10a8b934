"""Generate a small synthetic test dataset of edge-case pages, exports and shops."""

import json
import random
from datetime import UTC, datetime

from tests import brute_force
from tests.helpers import make_line_rows, write_table

PRODUCT_OPTIONS = [
    None,
    {"name": "ÉDITION", "value": "a"},
    {"name": "édition", "value": None},
    {"name": None, "value": "b"},
]
VALUES_BY_COLUMN = {
    "url": [
        None,
        "",
        "ali.test/p",
        "https://WWW.ali.test:8080/p",
        "http://twice.test?ali",
        "https://unknown.test",
    ],
    "content_html": [
        None,
        "",
        "no digits <b>here</b>",
        "<p>1-2</p>",
        "19,99",
        "<DEL class=' old  x '>UVP 24,99&nbsp;&euro;</DEL><ins>Sale £19.99<br><span>٠</span>-5",
        "<div>" * 150 + f"<span class='{'🚚' * 1200}'>$3,000,000,000.00<!-- 20 -->",
        "<script>p = 19.99; '</div>'</script></div><ul><li>1<li>1</ul>",
    ],
    "xhrs": [
        None,
        "",
        "{",
        "19.99",
        "[true, 1e-7, 0]",
        '{"price": 1, "other": {"x": "19,99"}, "price": 20}',
    ],
    "price_user": [None, "", "n/a", "19,99 €", "１９.９９", "20", "0", "-5"],
    "created_at": [
        None,
        datetime(2025, 1, 1, tzinfo=UTC),
        datetime(2024, 12, 31, 23, 59, 59, 999999, UTC),
    ],
    "fingerprint": [None, "", "f"],
    "user_language": [None, "", "de-DE"],
    "page_title": [None, "🚚"],
    "product_options": [None, [], PRODUCT_OPTIONS, PRODUCT_OPTIONS[::-1]],
    "price_element": [None, {"text": None}, {"text": "5 €"}],
}
SHOPS = {
    1: None,
    2: "",
    3: "ali.test",
    9: "twice.test",
    4: "twice.test",
    5: "UNKNOWN.TEST",
}


def write_edge_case_pages(data_dir) -> str:
    """Write the ``raw_data``, ``export_lines`` and ``shops`` tables to ``data_dir`` and return its path."""
    rng = random.Random(11)

    def make_page(page_id: int) -> dict:
        return {"id": page_id} | {
            column: rng.choice(values) for column, values in VALUES_BY_COLUMN.items()
        }

    def make_export_line() -> str:
        record = make_page(rng.randrange(30)) | {"created_at": rng.choice([None, 0])}
        if rng.random() < 0.5 and isinstance(
            parsed_xhrs := brute_force.try_parse_json(record["xhrs"]), dict | list
        ):
            record |= {"xhrs": parsed_xhrs, "price_user": 19.99}
        line = json.dumps(
            {name: value for name, value in record.items() if rng.random() < 0.9}
        )
        return line if rng.random() < 0.9 else line[:-1]

    write_table(
        data_dir, "raw_data", [make_page(page_id) for page_id in range(-50, 150)]
    )
    write_table(
        data_dir,
        "export_lines",
        make_line_rows(
            "export_id",
            {export_id: [make_export_line() for _ in range(40)] for export_id in "abc"},
        ),
    )
    write_table(
        data_dir,
        "shops",
        [{"id": shop_id, "domain": domain} for shop_id, domain in SHOPS.items()],
    )
    return str(data_dir)
