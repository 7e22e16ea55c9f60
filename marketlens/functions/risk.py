"""Risk scores, tiers and recommended actions derived from the probability of a negative review."""

from marketlens.functions.expressions import text_literal

DECISION_THRESHOLD = 0.5

# Each entry is (tier, minimum probability, recommended action).
RISK_TIERS = (
    ("HIGH", 0.6, "Proactive outreach needed — contact customer about delivery status"),
    ("MEDIUM", 0.3, "Monitor closely — ensure delivery stays on track"),
    ("LOW", 0.0, "No action needed — order is on track"),
)


def risk_columns(probability: str = "probability") -> dict[str, str]:
    """Build the risk output expressions, keyed by column name; all are null if the probability is null."""
    tier_cases = " ".join(
        f"WHEN {probability} >= {threshold}D THEN '{tier}'"
        for tier, threshold, _ in RISK_TIERS
    )
    action_cases = " ".join(
        f"WHEN {probability} >= {threshold}D THEN {text_literal(action)}"
        for _, threshold, action in RISK_TIERS
    )
    return {
        "risk_probability": f"round({probability}, 4)",
        "risk_score": f"round(100 * {probability}, 1)",
        "risk_tier": f"CASE {tier_cases} END",
        "recommended_action": f"CASE {action_cases} END",
        "prediction": f"""CASE WHEN {probability} >= {DECISION_THRESHOLD}D THEN 'negative'
                               WHEN {probability} IS NOT NULL THEN 'positive' END""",
    }
