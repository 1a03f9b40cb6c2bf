"""The forecasting methods in use, with their agreed hyperparameters."""

from wattscreen.models.base import Baseline
from wattscreen.models.ridge import Ridge
from wattscreen.models.trees.boosting import BoostedTrees, EarlyStopping
from wattscreen.models.trees.forest import Forest
from wattscreen.models.trees.growth import TreeSettings
from wattscreen.schema import SEED

BASELINE = Baseline()
RIDGE = Ridge(penalty=10.0)

SELECTED_FOREST = Forest(
    trees=50,
    settings=TreeSettings(
        max_depth=14,
        min_split_rows=20,
        min_leaf_rows=10,
        input_share=0.5,
        draw_share=0.30,
        bins=255,
        seed=SEED,
    ),
)
LIGHT_FOREST = Forest(
    trees=40, settings=SELECTED_FOREST.settings._replace(max_depth=12, draw_share=0.35)
)
EXTRA_TREES = Forest(
    trees=60,
    settings=TreeSettings(
        max_depth=16,
        min_split_rows=10,
        min_leaf_rows=5,
        input_share=0.7,
        draw_share=None,
        bins=None,
        seed=SEED,
    ),
)

BOOSTED_TREES = BoostedTrees(
    rate=0.05,
    max_rounds=200,
    max_leaves=31,
    min_leaf_rows=30,
    leaf_penalty=1.0,
    early_stopping=EarlyStopping(),
)
SAME_YEAR_TREES = BoostedTrees(
    rate=0.1, max_rounds=100, max_leaves=31, min_leaf_rows=20
)

COMPARED_METHODS = {
    "baseline": BASELINE,
    "ridge": RIDGE,
    "random_forest": LIGHT_FOREST,
    "extra_trees": EXTRA_TREES,
    "boosted_trees": BOOSTED_TREES,
}
