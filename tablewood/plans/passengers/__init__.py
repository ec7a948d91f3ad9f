"""Feature engineering, reports and survival prediction for ship passengers."""
