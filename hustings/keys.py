"""Key columns used throughout the library."""

CONTEST_KEY = ("contest_id",)

# One line-up of candidates in one contest. Scores are never aggregated across line-ups.
RACE_KEY = ("contest_id", "scenario")

# One candidate in one race.
SERIES_KEY = ("contest_id", "scenario", "entity")

# One candidate in one contest, across all line-ups.
CANDIDATE_KEY = ("contest_id", "entity")

# One fieldwork period of one pollster.
WAVE_KEY = ("contest_id", "wave_id")

# One scenario of one wave.
POLLED_SCENARIO_KEY = ("contest_id", "scenario_id")

# One published score: a candidate in one scenario of one wave.
READING_KEY = ("contest_id", "scenario_id", "entity")

# One run-off pairing, identified by its label, across all waves.
DUEL_KEY = ("contest_id", "duel")

# One run-off question of one wave.
QUESTION_KEY = ("contest_id", "duel_id")

# A pair of candidates in one contest, ordered so that entity_a < entity_b.
PAIRING_KEY = ("contest_id", "entity_a", "entity_b")

# One proposal of one candidate.
MEASURE_KEY = ("contest_id", "entity", "measure")
