"""Models that complement the rule-based segments: clustering, churn and spend prediction, offers and lifetime value."""
