"""Edge-case rows for every table. All data, including the malformed text, is synthetic."""

import json
import math
from datetime import UTC, date, datetime

from tests.support import ABSENT, TRADE, at, message, trade_json

FIRST_ID = 10**12
EMOJI = "\U0001f4b9"


def _assign_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [row | {id_column: FIRST_ID + i} for i, row in enumerate(rows)]


def _messages() -> list[dict]:
    sell = {"side": "S", "party": TRADE["counterparty"], "counterparty": TRADE["party"]}
    trades = [
        (trade_json(), 0),
        (trade_json(), 0),
        (trade_json(**sell, volume=100.0), -0.0005),
        (trade_json(**sell), 60),
        (trade_json(**sell), 60.000001),
        (trade_json() + " trailing", 1),
        (trade_json() + trade_json(), 1),
        (f" \n{trade_json()}\t", 4.999999),
        (trade_json().replace('"', "'"), 5),
        (trade_json([" .5 ", "1e-3", 1, "+0."]), 5),
        (trade_json(["0.5d", "0.5", "0.5", "0.5"]), 5),
        (trade_json(["0x1p-1", "0.5", "0.5", "0.5"]), 5),
        (trade_json(["-1e999", "0.5", "0.5", "0.5"]), 5),
        (trade_json([True, "0.5", "0.5", "0.5"]), 5),
        (trade_json(price=ABSENT, Price=1), 6),
        (trade_json(price="12.5", volume="100", max_bank="7"), 6),
        (trade_json(price={"bid": 1}, volume=2**63), 6),
        (trade_json(party=17, category=["a", 1], type=False, unit=f'\\"\n{EMOJI}'), 7),
        (trade_json(trade_date="2023-02-29", trade_time="2024-03-18T24:00:00Z"), 7),
        (trade_json(trade_date="2024-3-18", trade_time="2024-03-18T00:00:00"), 7),
        (trade_json(trade_date=20240318, trade_time="2024-03-10T02:30:00Z", side=1), 7),
        (trade_json(**{"a.b c": None, "nested": {}, "listed": [], "exchange": ""}), 30),
        ("{}", 31),
        ("1,2", 31),
        ("true", 31),
        ('""', 31),
    ]
    flat_trades = [
        ",,,",
        ",a,,a,,",
        "line\nbreak,\\",
        "0,1,2, 3e0 ,4,-.5,6,7,8,9,10.",
        "0,1,2,3,4,5",
    ]
    rows = [message(0, value, seconds) for value, seconds in trades]
    rows += [message(0, value, 9.999999, "flat_trades") for value in flat_trades]
    rows += [message(0, trade_json(category=ABSENT), 50, "ttrades")]
    rows += [message(0, "x", 1, topic) for topic in ("Trades", "007", "a/b=c", "")]
    offsets = (0, 1, 62, 63, 64, 65, 127, 129, 191, 192, 1000)
    offset_gap_rows = [message(n, None, 2, "offsets") for n in offsets]
    return _assign_ids("message_id", _assign_ids("offset_no", rows) + offset_gap_rows)


def _trade_legs() -> list[dict]:
    trade_time = datetime(2024, 3, 10, 3, 15, tzinfo=UTC)
    leg = TRADE | {
        "arrival_time": at(0),
        "trade_date": date(2024, 3, 10),
        "trade_time": trade_time,
    }
    overrides = [
        {},
        {},
        {"arrival_time": at(-1)},
        {"ccp": "USD", "unit": None},
        {"side": "S", "party": None, "counterparty": None, "volume": 7},
        {"side": "B", "party": None, "counterparty": None, "volume": 7},
        {"price": math.nan},
        {"price": -math.inf, "currency": "usd"},
        {"price": -3.0, "currency": " USD", "volume": 2**40},
        {"trade_date": None, "currency": ""},
        {"trade_date": date(2024, 2, 1), "trade_time": at(3600.0004)},
        {
            "party": f"A{EMOJI}é\u4e2dXX",
            "symbol": "other",
            "country": "",
            "currency": "Other",
        },
        {"party": f"A{EMOJI}é\u4e2dXX", "symbol": "X" * 200, "country": "tab\tbed"},
        {
            "party_weight": " 6.5065065065e-1 ",
            "exchange_weight": "0.",
            "category": None,
        },
        {"party_weight": "Infinity"},
        {"party_weight": "0,85"},
    ]
    return _assign_ids(
        "row_id", [leg | override for override in overrides] + [{"arrival_time": at(0)}]
    )


def _executions() -> list[dict]:
    execution = TRADE | {
        "trade_time": datetime(2024, 3, 25, 23, 59, 59, 999999, tzinfo=UTC)
    }
    overrides = [
        {},
        {
            "trade_time": datetime(2024, 11, 3, 6, 30, tzinfo=UTC),
            "price": None,
            "volume": None,
        },
        {"counterparty": TRADE["party"], "side": "S", "ccp": "UNKNOWN"},
        {"party": f"{EMOJI}é", "symbol": "", "exchange": "other"},
        {
            "party": 'QUOTE"XX',
            "counterparty": None,
            "symbol": None,
            "side": None,
            "ccp": "",
        },
    ]
    rows = _assign_ids("execution_id", [execution | override for override in overrides])
    return rows + rows


def _banks() -> list[dict]:
    rows = [
        ("AAAAXX11", "Testland", ' "Quoted", Bank '),
        ("AAAAXX11", "Testlandia", "Shadowed"),
        ("BBBBXX22", None, "Line\nBreak"),
        (f"{EMOJI}é", "oTHer", ""),
        ('QUOTE"XX', "Zzzzzzzzzzzzzzzzzzzzzzzzzzzzzz", None),
        (" ", "", "Blank"),
    ]
    return _assign_ids(
        "bank_id", [dict(zip(("swift", "country", "name"), row)) for row in rows]
    )


def _symbols() -> list[dict]:
    base_symbol = {
        "symbol": "ODD.ZZ",
        "exchange": "TST",
        "year_low": " 1e1",
        "year_high": "12.",
    }
    overrides = [
        {"currency": "", "type": ""},
        {"currency": "gbP", "type": "mutual FUND"},
        {"currency": "JPY", "year_high": "99"},
        {"currency": "other", "symbol": "", "exchange": "other"},
        {"currency": " ", "symbol": None},
    ]
    return _assign_ids("symbol_id", [base_symbol | override for override in overrides])


def _exchanges() -> list[dict]:
    hours = {
        "suffix": ".ZZ",
        "open_hour": "9",
        "close_hour": "17.5",
        "utc_offset": "5.75",
    }
    return [
        hours | {"exchange": "A Closed Hall", "open_hour": "n/a"},
        hours | {"exchange": "B Test Hall"},
        hours | {"exchange": "C Shadowed Hall", "utc_offset": "-11"},
    ]


def _reference_lines() -> list[dict]:
    lines = [
        ("ccps", 'a"b, c ,"",'),
        ("ccps", '"a ""b"", c",d,e,""""'),
        ("ccps", 'a,b,c,"d'),
        ("ccps", 'a,b,c,"d""'),
        ("ccps", ",,,"),
        ("ccps", " "),
        ("ccps", f'#a,\\,{EMOJI},"{"x" * 50_000}"'),
        ("holidays", "a,b,c,d"),
        ("banks", '"First","Testland","","","AAAAXX11"'),
        ("banks", '" ""Quoted"", Bank ","Testland","","","AAAAXX11"'),
        ("symbols", "ODD.ZZ,,TST,,,,,, 1e1,12.,,"),
        ("symbols", ",Keyless,TST,,,,,,,,,"),
    ]
    rows = [
        {"dataset": name, "file_name": "odd.csv", "line": line} for name, line in lines
    ]
    return _assign_ids("line_id", _assign_ids("line_no", rows))


def _symbol_lines() -> list[dict]:
    raw = [
        "NEWA\tNo\u00a0break & Co.\tTST\tcurrency" + "\t-" * 8,
        "NEWA\tRepeated\tTST\tequity" + "\t-" * 8,
        "NEWA\tElsewhere\tALT\tequity" + "\t-" * 8,
        "NEWB\tNo currency\tTST\tequity" + "\t-" * 8,
        "A\t\tB",
        "A\t",
        "A\n",
        "\t",
        "3M",
    ]
    candidates = [
        prefix + "," * 8 for prefix in ("NEWA,N,TST,currency", "NEWB, ,TST,currency")
    ]
    candidates += ["NEWB,N,ALT,currency,Rates" + "," * 7, "NEWC,No type,TST," + "," * 8]
    lines = [("raw", line) for line in raw] + [
        ("candidates", line) for line in candidates * 2
    ]
    return _assign_ids(
        "line_id", [{"list_name": name, "line": line} for name, line in lines]
    )


def _response_body(**results) -> str:
    return json.dumps({"query": {"results": results}})


def _quote_responses() -> list[dict]:
    quotes = [
        ("NEWA", _response_body(quote={"Currency": "OLD"})),
        (
            "NEWA",
            _response_body(
                quote={"Currency": " GBp", "FiftydayMovingAverage": "0", "YearLow": 3}
            ),
        ),
        ("NEWA", _response_body(quote=[{"Currency": "LIST"}])),
        ("NEWA", _response_body(quote={"Currency": "TRAILED"}) + "}"),
        ("NEWA", _response_body(quote="")),
        ("NEWB", _response_body(quote={})),
        (
            "ODD.ZZ",
            _response_body(
                quote={"FiftydayMovingAverage": "", "LastTradePriceOnly": '1,0"'}
            ),
        ),
    ]
    return _assign_ids(
        "seq", [{"request_key": symbol, "body": body} for symbol, body in quotes]
    )


def _crawl_responses() -> list[dict]:
    nested = {
        "z": {"content": 'a"\\'},
        "title": '"content":"no"',
        "a": [{"content": "é\n"}],
    }
    table = [
        {"td": ["1.2.", nested, '{"content":"text"}', None, {"b": {"content": 7}}]},
        {"td": [" ", "", [{"content": "listed"}], {}, "SWIFT", "extra"]},
        {"td": ["1.2.3.4", "a", "b", "c", "d"]},
        {"td": [1, "a", "b", "c", "d"]},
        {"td": "text"},
        None,
        5,
    ]
    links = [
        None,
        "text",
        *({"href": "/odd/", "content": name} for name in ("", "Oddland")),
    ]
    pages = [
        ("index", "/odd-index/", _response_body(a=links)),
        ("country", "/odd/", _response_body(a=[{"href": "/odd/"}, {"href": "/odd"}])),
        ("country", "/odd", _response_body(a=[{"href": "/odd/3"}, {"href": "/odd/"}])),
        ("country", "/unlinked/", _response_body(a=[{"href": "/unreachable/"}])),
        ("banks", "/odd/", _response_body(tr=[{"td": ["1", "older", "b", "c", "d"]}])),
        ("banks", "/odd/", _response_body(tr=table)),
        ("banks", "/odd/", _response_body(tr=table[0])),
        ("banks", "/odd", _response_body(tr=[])),
    ]
    rows = [
        {"kind": k, "request_key": "Oddland", "path": p, "body": b} for k, p, b in pages
    ]
    return _assign_ids("seq", rows)


def _vector_lines() -> list[dict]:
    lines = [
        "[ 0.84083084 ,.65065065065,1.0E-11,-0.0]",
        "[1,2,3,1e999]",
        "[1,2,3,4d]",
        "[1,2,3,4 5]",
        "[1,2,3,]",
        " [1,2,3,4]",
        "[1,2,3,4]\n",
        "[[1,2,3,4]]",
    ]
    rows = [
        {"file_name": "odd.txt", "arrival_time": at(0), "line": line} for line in lines
    ]
    return _assign_ids("line_id", rows)


EDGE_CASE_ROWS = {
    "messages": _messages(),
    "trade_legs": _trade_legs(),
    "executions": _executions(),
    "banks": _banks(),
    "symbols": _symbols(),
    "ccps": [{"bic_code": "", "full_name": "Nameless"}],
    "exchanges": _exchanges(),
    "reference_lines": _reference_lines(),
    "symbol_lines": _symbol_lines(),
    "quote_responses": _quote_responses(),
    "crawl_responses": _crawl_responses(),
    "vector_lines": _vector_lines(),
}
