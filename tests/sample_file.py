"""Synthetic, deliberately malformed test file with one line for each parsing and cleaning rule."""

HEADER = "# tx_id | tx_datetime | customer_id | terminal_id"

SAMPLE_LINES = [
    HEADER,
    "0,2019-08-22 06:51:03,0,711,70.91,24663,0,0,0",
    "0,2019-08-22 06:51:03,0,711,70.91,24663,0,0,0",
    "1,2019-08-22 05:10:37,-999999,753,90.55,18637,0,0,0",
    "1,2019-08-22 05:10:37,-999999,753,90.55,18637,0,0,0",
    "2,2019-08-22 19:30:33,2,0,0,70233,0,0,0",
    "3,2019-08-22 19:30:34,2,0,NaN,70233,0,0,0",
    "4,2019-08-22 19:30:35,,0,5.0,70233,0,0,0",
    "5,2019-08-22 19:30:36,3,0,-1.5,70233,0,0,0",
    "6,2019-08-22 24:00:00,3,0,9.5,70233,0,0,0",
    "7,2019-08-22 01:00:00,3,0,9.5,70233,0,0,0",
    "7,2019-08-22 01:00:00,3,0,9.5,70233,0,1,0",
    "8,2019-08-22 01:00:00,3,Err,9.5,70233,0,1,2",
    "9,2019-08-22 01:00:00,3",
    "10,2019-08-22 01:00:00,3,1,9.5,70233,0,1,2,extra",
    "11,2019-08-22 01:00:00,99999999999,1,9.5,70233,0,1,300",
    "# mid comment",
    "12,2019-08-22 01:00:00, 3,1,9.5,70233,0,1,2",
    "",
    "13,2019-08-22T01:00:00Z,3,1,,70233,0,1,2",
]

SAMPLE_FUNNEL = {
    "rows_in": 17,
    "after_duplicates": 15,
    "after_customer": 11,
    "after_amount": 7,
}
SAMPLE_KEPT_IDS = [0, 3, 6, 7, 7, 8, 10]
EMPTY_FUNNEL = dict.fromkeys(SAMPLE_FUNNEL, 0)
