"""DataFrame-to-DataFrame operators. Each is a plain function usable with ``df.transform``."""
