"""Flight reports, point-in-time correct delay features, and models that predict delays two hours ahead."""
