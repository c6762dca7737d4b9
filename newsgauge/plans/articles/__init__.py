"""The article pipeline: themes, theme labels, economic tone and tone predictions."""
