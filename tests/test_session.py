from eventlens.session import new_work_dir, work_root


def test_work_dirs_are_fresh_and_under_the_root(spark):
    root = work_root(spark)
    a, b = new_work_dir(spark, "probe"), new_work_dir(spark, "probe")
    assert a != b and a.startswith(root) and b.startswith(root)
