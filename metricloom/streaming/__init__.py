"""Jobs that update tables incrementally from a stream or from successive batch loads.

They accept arbitrarily late data, so none of them uses a watermark. Each can be stopped at any
point and restarted with the same arguments, without data loss or double counting.
"""
