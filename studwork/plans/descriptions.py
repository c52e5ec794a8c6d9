"""Analyst-facing descriptions of the published tables, their columns and the metric views."""

OBJECT_DESCRIPTIONS = {
    "brick_sets": (
        "One row per set. Start here, and join the three metric views on set_num for a set's "
        "licence status, complexity and figure density."
    ),
    "themes": (
        "One row per theme, arranged in a tree that may be deep and may hold cycles. Sets under a "
        "licensed theme are believed to retire about 30% faster; ip_dependency_flag says which."
    ),
    "brick_parts": "One row per element, whatever its colour. Some elements are in no inventory.",
    "colors": "One row per colour in which an element can come.",
    "inventories": (
        "One row per version of a set's contents. Only those at a set's highest version are "
        "current; if several share it, they count together."
    ),
    "inventory_parts": (
        "The lines of each inventory: an element, its colour and how many. The supplier's weekly "
        "feed replaces an inventory's lines as a whole. Lines can repeat, so there is no key."
    ),
    "minifigs": "One row per figure that sets can contain.",
    "inventory_minifigs": (
        "The figures of each inventory. Sum them per inventory before joining inventory_parts, "
        "or every figure is counted once per line."
    ),
    "ip_dependency_flag": (
        "Certified. One row per set with a known theme; ip_dependent is true if that theme or any "
        "above it is licensed. Keep licensed and original sets apart in any study of retirement."
    ),
    "set_complexity_score": (
        "Certified. A set's current non-spare lines over the mean of its theme, times "
        "1 + ln(1 + number of colours). Sets that score above 1.5 count as complex."
    ),
    "figure_density": (
        "Certified. Figures per current non-spare line. Above 0.05 a set is a collector's item, "
        "whose time on sale depends on its characters more than on its build."
    ),
}

# The catalog objects plus those published by the market and risk jobs.
ALL_OBJECT_DESCRIPTIONS = OBJECT_DESCRIPTIONS | {
    "set_prices": (
        "Resale quotes as the community sent them, with copies and unusable prices. For a set's "
        "current price take secondary_market_premium."
    ),
    "secondary_market_premium": (
        "Certified. premium = (secondary_price - original_rrp) / original_rrp, from each set's "
        "latest usable quote. A negative value marks an underperformer."
    ),
    "set_retirement_features": (
        "The inputs of the retirement-risk model, for every set that has all three certified "
        "metrics, retired or not."
    ),
    "set_retirement_scores": (
        "One row per set on sale on the scoring day, with its risk of being retired within the "
        "model's horizon and the features that it was scored on."
    ),
    "set_retirement_report": (
        "The scores summed by theme, by segment and by age. Every set counts once in each "
        "dimension, so filter on one dimension before adding rows up."
    ),
}

_FEATURE_DESCRIPTIONS = {
    "set_num": "The key, in brick_sets.set_num.",
    "theme_id": "The set's own theme, in themes.id. It is not a feature.",
    "ip_dependent": "True if the set's theme, or any above it, is licensed.",
    "set_complexity_score": "The certified score: size within the theme, weighted by colours.",
    "figure_density": "The certified number of figures per current non-spare line.",
    "age_bin": "Years since release, as of the scoring year: 0-1, 2-3, 4-5, 6-10, 11+ or unknown.",
    "transparent_ratio": "The share of see-through lines among those of a known colour.",
}

COLUMN_DESCRIPTIONS = {
    "brick_sets": {
        "set_num": "The key. It is opaque text: '0013-2' and '13-2' are different sets.",
        "name": "The set's name. It is neither unique nor always present.",
        "year": "Year of release. Risk is not linear in age, so models take it in bins.",
        "theme_id": "The set's own theme, in themes.id.",
        "num_parts": (
            "Pieces as printed on the box, spares included, and often wrong. It is no measure of "
            "complexity and no model feature: take set_complexity_score."
        ),
    },
    "themes": {
        "id": "The key.",
        "name": "The theme's name. Names repeat, and do not tell whether a theme is licensed.",
        "parent_id": "The theme above this one, in themes.id; null at the top of a tree.",
        "is_licensed_root": (
            "True if this very theme is on the list of licensed franchises. The themes below it "
            "inherit the licence but not this flag."
        ),
    },
    "brick_parts": {
        "part_num": "The key. It is text: '48' and '0048' are different elements.",
        "name": "The element's name.",
        "part_cat_id": "The element's category. Categories have no table.",
        "part_material": (
            "What the element is made of, in free spelling. Materials other than plastic are "
            "thought to go with premium and licensed sets."
        ),
    },
    "colors": {
        "id": "The key.",
        "name": "The colour's name.",
        "rgb": "Six hexadecimal digits, as text, for drawing the colour.",
        "is_trans": (
            "True for a see-through colour. Sets with over a quarter of their lines in such "
            "colours form a segment of their own in risk models."
        ),
    },
    "inventories": {
        "id": "The key. A higher id is not a later version.",
        "version": "Counts a set's revisions, with gaps and ties. A null version is never current.",
        "set_num": "The set, in brick_sets.set_num.",
    },
    "inventory_parts": {
        "inventory_id": "The inventory, in inventories.id.",
        "part_num": "The element, in brick_parts.part_num.",
        "color_id": "Its colour, in colors.id.",
        "quantity": "Pieces on this line. The certified metrics count lines and ignore it.",
        "is_spare": (
            "True for extra pieces that the build does not need. They make a set look larger "
            "than it is, so keep only lines where this is false when measuring one."
        ),
    },
    "minifigs": {
        "fig_num": "The key.",
        "name": "The figure's name.",
        "num_parts": "Pieces in the figure itself. More than 10 make it a premium figure.",
    },
    "inventory_minifigs": {
        "inventory_id": "The inventory, in inventories.id.",
        "fig_num": "The figure, in minifigs.fig_num.",
        "quantity": "Copies of the figure on this line.",
    },
    "set_prices": {
        "quote_id": "Identifies a quote. Rows with the same id are copies.",
        "set_num": "The set, in brick_sets.set_num, as the reporter typed it.",
        "reporter_id": "Who sent the quote; null if anonymous.",
        "original_rrp": "The list price. A quote is usable only if both prices are above 0.",
        "secondary_price": "The resale price, in the currency of the list price.",
        "quoted_at": "When the price was seen, in UTC. This decides which quote is the latest.",
        "received_at": "When the quote first arrived, in UTC; sometimes weeks later.",
    },
    "set_retirement_features": _FEATURE_DESCRIPTIONS,
    "set_retirement_scores": {
        **_FEATURE_DESCRIPTIONS,
        "segment": "collector, transparent, both or standard.",
        "risk": "The model's probability of retirement within the horizon, from 0 to 1.",
        "risk_rank": "1 for the highest risk; ties go to the lower set number.",
    },
    "set_retirement_report": {
        "dimension": "What the sets are grouped by: theme, segment or age.",
        "bucket": "The theme's id, the segment or the age bin, as text.",
        "ip_dependent": "Licensed and original sets are never pooled.",
        "set_count": "The scored sets in the bucket.",
        "expected_retirements": "The sum of their risks.",
        "mean_risk": "The mean of their risks.",
        "high_risk_sets": "How many of them are at least as likely to retire as not.",
    },
}
