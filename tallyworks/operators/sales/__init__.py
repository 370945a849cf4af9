"""Sales operators for revenue, margin, growth, rankings and funnels."""
