"""Models trained on sales: segmentation, repeat purchases, recommendations and demand."""
