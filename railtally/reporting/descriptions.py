"""Descriptions of the published models and their columns, and the model-to-dashboard mapping."""

MODEL_DESCRIPTIONS = {
    "stg_movements": "Every stored report of an arrival or departure, with the columns that reporting uses.",
    "stg_operating_companies": "The list of operating companies as it was loaded. An id may be listed twice.",
    "fct_movements": "Every report with its company's name, once for each time that the company is listed.",
    "top_off_route_train": "The train with the most off-route records over all history.",
    "top_late_company": "The company with the most late records since three days before today.",
    "top_on_time_company": "The company with the most on-time records since three days before today.",
    "never_late_or_off_route": "The trains, per company, whose every record is known to be neither of the two.",
    "peak_late_hour_per_day": "The hour of each UTC date that has the most late records.",
}

# Keyed by column name alone, since a column has the same meaning in every model.
COLUMN_DESCRIPTIONS = {
    "actual_date": "The UTC date on which the records' events happened.",
    "actual_hour": "The UTC time of day at which the hour begins, as HH:00:00.",
    "actual_timestamp_utc": "When the train arrived or departed.",
    "company_name": "The name of the operating company; null if its id is not listed.",
    "event_source": "How the report was made: AUTOMATIC or MANUAL.",
    "event_type": "What was reported: ARRIVAL or DEPARTURE.",
    "number_of_records": "How many fact rows were counted, repeats included.",
    "record_count": "How many fact rows were counted, repeats included.",
    "toc_id": "The two-digit code of the operating company, with its leading zero.",
    "train_id": "The id of one run of a train.",
    "variation_status": "What the feed says of the train: ON TIME, LATE, EARLY or OFF ROUTE.",
}

DASHBOARDS = {
    "fct_movements": "overview",
    "top_off_route_train": "questions",
    "top_late_company": "questions",
    "top_on_time_company": "questions",
    "never_late_or_off_route": "questions",
    "peak_late_hour_per_day": "questions",
}
