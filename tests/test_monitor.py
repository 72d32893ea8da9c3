from datetime import date

import pytest

from dunlin.monitoring.monitor import RULES, SHIPPED_PROFILES, Profile
from dunlin.monitoring.queries import monitoring_run
from dunlin.settings import Settings
from tests.feeds import at, make_call, feb


def test_base_profile_lists_every_rule_with_default_limit():
    profile = Profile.read(SHIPPED_PROFILES[0])
    assert {**profile.limits, **dict.fromkeys(profile.enabled)} == {
        name: rule.limit for name, rule in RULES.items()
    }


@pytest.mark.parametrize(
    "entries",
    [
        "[limits]\nVOLUME = 5",
        "[limits]\nSIN_ARCHIVOS = 5",
        "[limits]\nSCORE = '1'",
        "[limits]\nSCORE = nan",
        "[enabled]\nSCORE = 0",
        "[limites]\nSCORE = 1",
    ],
)
def test_rejects_invalid_profile_entry(tmp_path, entries):
    (tmp_path / "profile.toml").write_text(f"profile = 'X'\n{entries}")
    with pytest.raises(ValueError):
        Profile.read(tmp_path / "profile.toml")


def test_profile_sets_limits_and_replaces_only_its_own_alerts(
    spark, feeds, warehouse, tmp_path
):
    slow_run = {
        "stage_name": "PAGOS",
        "status": "COMPLETADO",
        "registrado_el": at(date(2026, 1, 9)),
    }
    # The effective call rate drops by 12.5%, from 1 to 7/8.
    calls = [
        make_call("1", feb(1), management="SI"),
        make_call("1", feb(2)),
        *[make_call("1", feb(2), management="SI")] * 7,
    ]
    raw = feeds(
        run_log_b=[{**slow_run, "duration_seconds": 2000.0}], contactos_bot=calls
    )
    disabled_rules = "\n".join(
        f"{rule} = false" for rule in RULES.keys() - {"DURACION", "EFECTIVIDAD"}
    )

    def run_profile(name: str, limits: str) -> list:
        profile_path = tmp_path / "profile.toml"
        profile_path.write_text(
            f"profile = '{name}'\n[limits]\n{limits}\n[enabled]\n{disabled_rules}"
        )
        settings = Settings(warehouse_dir=warehouse.root)
        return sorted(
            monitoring_run(
                spark, raw.source_dir, settings, profiles=[profile_path]
            ).collect()
        )

    duration_alert = ("A", "DURACION", date(2026, 1, 9), "PAGOS", 2000, 1800)
    effectiveness_alert = ("B", "EFECTIVIDAD", feb(2), "BOT", 0.875, 12.4)
    assert run_profile("A", "EFECTIVIDAD = 12.5") == [duration_alert]
    assert run_profile("B", "EFECTIVIDAD = 12.4\nDURACION = 2000") == [
        duration_alert,
        effectiveness_alert,
    ]
    assert run_profile("A", "DURACION = 3000") == [effectiveness_alert]
