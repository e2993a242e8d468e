"""Default settings for the rating study."""

# The rating scale, in stars.
MIN_RATING = 0.5
MAX_RATING = 5.0
MID_RATING = (MIN_RATING + MAX_RATING) / 2
MIN_LIKED_RATING = 4.0

# The fraction of rows sampled for each holdout set, and the random seed.
HOLDOUT_FRACTION = 0.1
SEED = 1

# The final model's regularisation strength, the tuning grid as (first, last, step), and the target RMSE.
LAMBDA = 4.25
LAMBDA_RANGE = (2.0, 6.0, 0.25)
TARGET_RMSE = 0.86490

# The iteration limit for fits that do not converge to their tolerance.
MAX_PASSES = 200

# A movie is popular above this many ratings; the age trend uses only mean ratings within this range.
POPULARITY_THRESHOLD = 4000
TREND_RANGE = (1.5, 5.0)

# A feed event is late if it is received more than this many seconds after its event time.
LATE_AFTER_SECONDS = 7 * 86400
