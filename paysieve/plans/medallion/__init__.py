"""The medallion layers: raw bronze tables, clean silver datasets and trusted gold metrics."""
