"""Registry of the study queries and streaming jobs exposed by the CLI."""

from tallyframe.plans import arthritis, endgame, houses, nutrition, phones, stroke
from tallyframe.sources.tables import (
    HEALTH_INTERVIEWS,
    NUTRITION_SURVEYS,
    PHONE_TEST_LINES,
    STROKE_RECORDS,
)
from tallyframe.streaming.arthritis import track_monthly_shares
from tallyframe.streaming.nutrition import track_yearly_means
from tallyframe.streaming.phones import score_arriving_lines
from tallyframe.streaming.stroke import track_record_sample, track_work_and_residence

STUDIES = (nutrition, stroke, endgame, phones, houses, arthritis)

QUERIES = {name: getattr(study, name) for study in STUDIES for name in study.__all__}

# Maps each job name to its (streaming function, source table).
STREAMS = {
    "yearly_means": (track_yearly_means, NUTRITION_SURVEYS),
    "phone_scoring": (score_arriving_lines, PHONE_TEST_LINES),
    "stroke_frequencies": (track_work_and_residence, STROKE_RECORDS),
    "stroke_sample": (track_record_sample, STROKE_RECORDS),
    "arthritis_monthly_shares": (track_monthly_shares, HEALTH_INTERVIEWS),
}
