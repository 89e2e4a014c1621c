"""Column lists and schemas of the rating-card tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 34 outfield skills, in table order. These are the clustering features.
OUTFIELD_SKILLS = [
    "pace", "acceleration", "sprint_speed",
    "dribbling", "agility", "balance", "reactions", "ball_control", "composure",
    "shooting", "positioning", "finishing", "shot_power", "long_shots", "volleys", "penalties",
    "passing", "vision", "crossing", "free_kick", "short_pass", "long_pass", "pass_curve",
    "defending", "interceptions", "heading", "marking", "standing_tackle", "sliding_tackle",
    "physicality", "jumping", "stamina", "strength", "aggression",
]

# The six goalkeeping skills, in table order. Used by exports and PCA, never by the fit.
GK_SKILLS = ["gk_diving", "gk_reflexes", "gk_handling", "gk_speed", "gk_kicking", "gk_positioning"]

ALL_SKILLS = OUTFIELD_SKILLS + GK_SKILLS

CARD_ID = "card_id"

CARD_SCHEMA = T.StructType(
    [
        T.StructField("card_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("overall", T.IntegerType()),
        T.StructField("position", T.StringType()),
        T.StructField("club_id", T.LongType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("edition", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in ALL_SKILLS]
)

CARD_COLUMNS = [f.name for f in CARD_SCHEMA.fields]

# The eight tactical ratings used to segment clubs, in feature order.
TEAM_STYLE_FEATURES = [
    "build_up_play_speed", "build_up_play_passing",
    "chance_creation_passing", "chance_creation_crossing", "chance_creation_shooting",
    "defence_pressure", "defence_aggression", "defence_team_width",
]

# Wine measurements shown in the parallel-coordinates view, in output order.
WINE_VIEW_FEATURES = ["density", "residual_sugar", "total_sulfur_dioxide", "fixed_acidity"]
