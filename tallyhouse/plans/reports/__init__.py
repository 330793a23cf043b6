"""Reports for financial controllers. Income is positive and costs negative, except in cost columns."""
