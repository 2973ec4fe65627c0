"""Machine learning models: risk scores, forecasts, recommendations, segmentation and price elasticity."""
